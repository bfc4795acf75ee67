"""Main-text extraction from web pages using per-host wrapper induction.

Pages are parsed map-side, so only their compressed block trees are shuffled. Each host's pages are
hash-bucketed into cohorts of bounded size, and a template is induced per cohort. Every page thus
contributes to a template, and even a host with a third of the crawl is spread across all tasks.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from wordloom.llm import dom
from wordloom.llm.batches import Batches, split_by_bytes
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.llm.wrappers import extract_articles
from wordloom.plans.joins import ROW_BYTES, LookupTable
from wordloom.plans.lineage import store

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]+)"


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 48, cohort_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``(page_id, url, text)`` for each row of ``pages(page_id, url, html)``.

    ``text`` contains the article's blocks in page order, with character references decoded and
    whitespace collapsed to single spaces. Cohorts target an average of ``cohort_pages`` pages or
    ``cohort_bytes`` bytes, whichever is reached first.

    Null or empty HTML and pages without an article yield an empty string. Pages are never
    truncated by length or depth. A page with no host, or the only page of its host, is extracted
    using its own layout alone. Duplicate pages do not cause their article to be treated as
    boilerplate. Ties between containers go to the first one. Empty input yields empty output. Null
    and duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored.
    """
    hostname = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    host_key = when(hostname.isNull(), xxhash64("page_id")).otherwise(
        xxhash64(hostname)
    )
    keyed_pages = select_deduplicated_texts(
        pages, "url", id_column="page_id", content="html"
    ).select(host_key.alias("host"), "page_id", col("url").cast("string"), "html")

    load = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / cohort_bytes
    )
    cohort_counts = keyed_pages.groupBy("host").agg(ceil(load).alias("n_cohorts"))
    large_hosts = store(cohort_counts.filter("n_cohorts > 1"), "large-hosts")
    host_lookup = LookupTable(
        large_hosts, "host", large_hosts.count() * ROW_BYTES, True
    )
    salt = pmod(xxhash64("page_id"), coalesce("n_cohorts", lit(1)))
    bucketed = host_lookup.attach(keyed_pages, "left").select(
        xxhash64("host", salt).alias("cohort"), "page_id", "url", "html"
    )

    trees = bucketed.mapInArrow(
        _parse_html_batches, "cohort bigint, page_id bigint, url string, tree binary"
    )
    return trees.groupBy("cohort").applyInArrow(
        _extract_cohort_texts, "page_id bigint, url string, text string"
    )


def _parse_html_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in split_by_bytes(batches, "html"):
        trees = (
            json.dumps(dom.parse(html), ensure_ascii=False)
            for html in batch["html"].tolist()
        )
        compressed = pa.array(
            [compressor.compress(tree.encode()) for tree in trees], pa.binary()
        )
        yield batch.drop_columns("html").append_column("tree", compressed)


def _extract_cohort_texts(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by("page_id")
    decompressor = zstandard.ZstdDecompressor()
    trees = [
        json.loads(decompressor.decompress(tree)) for tree in cohort["tree"].to_pylist()
    ]
    return cohort.select(["page_id", "url"]).append_column(
        "text", [extract_articles(trees)]
    )
