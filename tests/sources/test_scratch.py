from pathlib import Path
from urllib.parse import urlparse

import pytest

from metricmill.sources.scratch import materialize, scratch_scope


def exists(materialized_df) -> bool:
    return Path(urlparse(materialized_df.inputFiles()[0]).path).exists()


def test_scope_deletes_own_tables_and_transfers_retained_tables_to_parent(spark):
    preexisting_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        with scratch_scope() as inner_scope:
            intermediate_df = materialize(materialize(preexisting_df).select("id"))
            result_df = inner_scope.keep(intermediate_df.select("id"))
        assert exists(result_df) and not exists(intermediate_df)
        raise ZeroDivisionError
    assert exists(preexisting_df) and not exists(result_df)
