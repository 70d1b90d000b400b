"""Extract the main text of web pages using wrappers inferred per host."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricmill.llm import wrappers
from metricmill.llm.article import TEMPLATE_SHARE, extract_article_blocks
from metricmill.llm.batches import (
    TEXTS_PER_SLICE,
    chunked_udf,
    text_or_empty,
    temp_column_name,
)
from metricmill.llm.html_tree import parse_page
from metricmill.llm.url_filter import url_host
from metricmill.operators.joins import join_lookup
from metricmill.sources.scratch import materialize, scratch_scope

# Approximate number of wrappers aligned per group.
FAN_IN = 256

_OUTLINE_TYPE = pa.struct({"wrapper": pa.string(), "names": pa.list_(pa.string())})


def infer_wrappers(
    pages: DataFrame, fan_in: int = FAN_IN, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer one serialized ``wrapper`` per ``host`` from all its pages; see ``wrappers.loads``.

    Only page outlines are shuffled, never page text. Each host's outlines are aligned by tree
    reduction in groups of about ``fan_in``, so even a heavily skewed host is processed across the
    whole cluster. Grouping and ordering depend only on the pages. Duplicate pages count once, and
    pages without a host get no wrapper.

    Classes and ids that appear on a single page, or on too few to indicate a template, are omitted
    from the keys. Their elements are still matched by tag, so rare names do not make a wrapper
    grow with the host's page count.
    """
    with scratch_scope() as scope:
        outlines = materialize(
            pages.select(
                url_host(text_or_empty(url)).alias("host"), text_or_empty(html)
            )
            .toDF("host", "html")
            .filter("host != ''")
            .select(
                "host",
                chunked_udf(_outline_batch, _OUTLINE_TYPE)("html").alias("outline"),
            )
            .select("host", "outline.*")
            .distinct()
        )
        outline_counts = materialize(
            outlines.groupBy("host").agg(F.count("*").alias("groups"))
        )
        max_groups = outline_counts.agg(F.max("groups")).first()[0] or 0
        partial_wrappers = _drop_rare_names(outlines, outline_counts)
        while max_groups > 1:
            partial_wrappers, max_groups = _align_in_groups(
                partial_wrappers, fan_in
            ), math.ceil(max_groups / fan_in)
        return scope.keep(partial_wrappers.select("host", "wrapper"))


def extract_main_text(
    pages: DataFrame,
    site_wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's article as ``text``: one line per block, without markup or boilerplate.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Wrappers are inferred from ``pages`` unless :func:`infer_wrappers` output is passed in.

    Pages are not truncated. A page that is null, empty or has no article yields an empty string.
    Without a wrapper (e.g. for a null URL), extraction uses only the page's own markup. Duplicate
    rows are preserved, any ``text`` column is overwritten, and empty input yields empty output.
    """
    if site_wrappers is None:
        site_wrappers = infer_wrappers(pages, url=url, html=html)
    with_host = pages.select(
        F.struct("*").alias("page"), url_host(text_or_empty(url)).alias("host")
    )
    wrapper_col = temp_column_name()
    joined = join_lookup(
        with_host, site_wrappers, ["host"], "left", rows_per_slice=TEXTS_PER_SLICE
    )
    with_wrapper = joined.select("page.*", F.col("wrapper").alias(wrapper_col))
    text = chunked_udf(_extract_text_batch, pa.string())(
        text_or_empty(html), wrapper_col
    )
    return with_wrapper.withColumn("text", text).drop(wrapper_col)


def _drop_rare_names(outlines: DataFrame, outline_counts: DataFrame) -> DataFrame:
    """Strip each host's rare names from its outlines and add its outline count as ``groups``."""
    grouped_names = outlines.select("host", F.explode("names").alias("name")).groupBy(
        "host", "name"
    )
    common_names = (
        join_lookup(grouped_names.count(), outline_counts, ["host"])
        .filter(
            F.col("count") >= F.greatest(F.lit(2), TEMPLATE_SHARE * F.col("groups"))
        )
        .groupBy("host")
        .agg(F.collect_list("name").alias("common"))
    )
    host_stats = outline_counts.join(common_names, "host", "left")
    rare_names = F.coalesce(F.array_except("names", "common"), "names")
    return join_lookup(
        outlines, host_stats, ["host"], rows_per_slice=TEXTS_PER_SLICE
    ).select(
        "host",
        "groups",
        chunked_udf(_strip_names_batch, pa.string())("wrapper", rare_names).alias(
            "wrapper"
        ),
    )


def _align_in_groups(partial_wrappers: DataFrame, fan_in: int) -> DataFrame:
    lines = F.array_join(F.sort_array(F.collect_list("wrapper")), "\n")
    return (
        partial_wrappers.withColumn("groups", F.ceil(F.col("groups") / fan_in))
        .groupBy("host", "groups", F.pmod(F.xxhash64("wrapper"), "groups"))
        .agg(lines.alias("lines"))
        .select(
            "host",
            "groups",
            chunked_udf(_align_batch, pa.string())("lines").alias("wrapper"),
        )
    )


def _outline_batch(sources: pa.Array) -> list[tuple[str, list[str]]]:
    outlines = (
        wrappers.build_page_wrapper(parse_page(source))
        for source in sources.to_pylist()
    )
    return [
        (wrappers.dumps(outline), sorted(wrappers.named_keys(outline)))
        for outline in outlines
    ]


def _strip_names_batch(outlines: pa.Array, rare: pa.Array) -> list[str]:
    return [
        (
            wrappers.dumps(wrappers.strip_names(wrappers.loads(serialized), set(keys)))
            if keys
            else serialized
        )
        for serialized, keys in zip(outlines.to_pylist(), rare.to_pylist(), strict=True)
    ]


def _align_batch(groups: pa.Array) -> list[str]:
    return [
        wrappers.dumps(
            reduce(wrappers.generalize, map(wrappers.loads, lines.split("\n")))
        )
        for lines in groups.to_pylist()
    ]


def _extract_text_batch(sources: pa.Array, serialized_wrappers: pa.Array) -> list[str]:
    encoded = serialized_wrappers.dictionary_encode()
    wrappers_by_id = dict(
        enumerate(map(wrappers.loads, encoded.dictionary.to_pylist()))
    )
    return [
        "\n".join(
            extract_article_blocks(parse_page(source), wrappers_by_id.get(wrapper_id))
        )
        for source, wrapper_id in zip(
            sources.to_pylist(), encoded.indices.to_pylist(), strict=True
        )
    ]
