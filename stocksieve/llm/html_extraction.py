"""Extract the main text of web pages using per-host consensus.

Scoring a single page is unreliable because its comments may outscore its article, but pages from
one host share a few templates. Each page first votes for the generalized tag-class path of its
highest-scoring container. Spark counts the votes per host, and text is then extracted from the
containers at each host's winning paths. Pages are not shuffled as long as the winning paths are
small enough to broadcast.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocksieve.llm.batches import make_sliced_udf
from stocksieve.llm.frames import PassthroughColumns, text_or_empty, to_valid_utf8
from stocksieve.llm.html_page import BoilerplateLikelihood, Element, Page
from stocksieve.operators.joins import join_skewed_lookup, apply_join_hint
from stocksieve.session import materialize

MIN_VOTES = 2
MIN_SHARE = 0.2

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Must match the seed of Spark's xxhash64.
_SEED = 42


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)


def _vote_content_paths(pages: pa.Array) -> pa.Array:
    best_containers = (Page(html).best() for html in pages.to_pylist())
    return pa.array(
        [container.path if container else "" for container in best_containers],
        pa.string(),
    )


def select_content_paths(
    pages: DataFrame, min_votes: int = MIN_VOTES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return (host, path, votes) for each host's winning content paths.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, so a host has
    at most 1 / ``min_share`` winning paths. Pages without a host or text do not vote.
    """
    path = make_sliced_udf(_vote_content_paths, "string")(to_valid_utf8("html"))
    votes_df = pages.filter(_extract_host() != "").select(
        _extract_host().alias("host"), path.alias("path")
    )
    counts_df = materialize(
        votes_df.groupBy("host", "path").agg(F.count("*").alias("votes"))
    )
    counts_df = counts_df.filter(F.col("path") != "")
    totals_df = counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    threshold = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
    return (
        join_skewed_lookup(counts_df, totals_df, "host")
        .filter(F.col("votes") >= threshold)
        .drop("turnout")
    )


def _select_container(page: Page, winners: list[int]) -> tuple[Element | None, bool]:
    """Return the page's content container and whether it was selected by consensus.

    Uses the first winning path with an eligible container, falling back to the page's best one.
    """
    page_best, containers_by_hash = page.best(), {}
    for container in sorted(
        page.containers, key=lambda element: (element.score, element.prose)
    ):
        # A headline outside this container means the page uses a different template.
        matches_template = container.has_headline or not (
            page_best and page_best.has_headline
        )
        if (
            matches_template
            and container.chars
            and max(container.doubt, container.buried) < BoilerplateLikelihood.CERTAIN
        ):
            containers_by_hash[
                xxhash.xxh64_intdigest(container.path.encode(), _SEED)
            ] = container
    candidates = (
        containers_by_hash.get(path_hash % (1 << 64)) for path_hash in winners
    )
    selected = next(filter(None, candidates), None)
    return selected or page_best, selected is not None


def _extract_text_batch(pages: pa.Array, winners: pa.Array) -> pa.Array:
    results = []
    for html, path_hashes in zip(pages.to_pylist(), winners.to_pylist(), strict=True):
        page = Page(html)
        container, by_consensus = _select_container(page, path_hashes or [])
        results.append(
            (page.text_of(container), container.path, by_consensus)
            if container
            else ("", None, False)
        )
    fields = {
        "text": pa.string(),
        "content_path": pa.string(),
        "by_consensus": pa.bool_(),
    }
    return pa.array(results, pa.struct(fields))


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add or replace ``text`` with the main content of each full ``html`` page, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed.
    Character references are decoded, and whitespace within a block is collapsed to one space.
    ``content_path`` is the path of the container used, and ``by_consensus`` indicates whether the
    host's vote selected it. ``winners`` can be the output of :func:`select_content_paths` for an
    earlier crawl.

    Null, empty or boilerplate-only HTML produces an empty string. A page with a null ``url`` or no
    matching winning path falls back to its own best container. Vote ties are broken by path name.
    Duplicate rows each vote and each appear in the output. Empty input produces an empty result.
    """
    winners = select_content_paths(pages) if winners is None else winners
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))[
        "path"
    ]
    host_paths_df = materialize(
        winners.groupBy(F.xxhash64("host").alias("host")).agg(
            F.transform(ranked_paths, lambda path: F.xxhash64(path)).alias("winners")
        )
    )
    (n_paths,) = host_paths_df.agg(F.sum(F.size("winners"))).first()
    passthrough = PassthroughColumns(
        pages, host=F.xxhash64(_extract_host()), html=to_valid_utf8("html")
    )
    df = join_skewed_lookup(
        passthrough.rows, apply_join_hint(host_paths_df, n_paths or 0), "host"
    )
    return_type = "struct<text: string, content_path: string, by_consensus: boolean>"
    df = df.withColumn(
        "found", make_sliced_udf(_extract_text_batch, return_type)("html", "winners")
    )
    return passthrough.restore(
        df.select("*", "found.*"), "text", "content_path", "by_consensus"
    )
