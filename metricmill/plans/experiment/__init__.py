"""An A/A/B price experiment with two control arms, A1 and A2, and one treatment arm, B."""
