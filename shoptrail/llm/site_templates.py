"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed and the hashes are counted per host. Subtrees that recur on many pages of a host are
removed, regardless of their tag and class names. Boilerplate that varies between pages, such as reader comments,
cannot be detected by frequency. It is removed in a second step, where the markup identifies it.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from shoptrail.llm.batches import spare_name, whole_text, with_arrow_columns
from shoptrail.llm.page_outline import OUTLINE_SCHEMA, outline
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize, materialize_with_cleanup

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (`pages`) and fraction (`share`) of a host's pages that a template subtree must appear on.

    `share` also caps the size of a host's template at the mean number of subtrees per page divided by `share`.
    """

    pages: int
    share: float

    def __post_init__(self) -> None:
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "recurrence takes at least two pages, and a share above 0 and up to 1"
            )

    def is_met(self) -> Column:
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("host_pages")
        )


# Ads and notices rotate, so the threshold outside the article body is low. Different articles can legitimately share
# a sentence, so content inside the body only counts as template if it appears in nearly all of them.
AROUND_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.01)
WITHIN_ARTICLE_THRESHOLD = TemplateThreshold(pages=8, share=0.8)


def page_outlines(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return each page's `host` and parsed outline, with all input columns except the HTML in a `page` struct."""

    def parse_outlines(documents: pa.Array) -> list[tuple]:
        return list(zip(*map(outline, documents.to_pylist())))

    host = nullif(regexp_extract(lower(url_col), _HOST_PATTERN, 1), lit(""))
    page_struct = struct(*(col(f"`{name}`") for name in pages.drop(html_col).columns))
    pages_with_host = pages.select(
        page_struct.alias("page"),
        host.alias("host"),
        whole_text(html_col).alias("markup"),
    )
    return with_arrow_columns(
        pages_with_host, OUTLINE_SCHEMA, parse_outlines, "markup"
    ).drop("markup")


def find_templates(
    outlines: DataFrame,
    around: TemplateThreshold = AROUND_ARTICLE_THRESHOLD,
    within: TemplateThreshold = WITHIN_ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return, per `host`, the hashes of the template subtrees to remove `around` and `within` the article.

    Pages are deduplicated by host and article, so an article served at many URLs is not mistaken for template.
    """
    valid_df = outlines.filter("host IS NOT NULL AND size(subtrees) > 0")
    articles = valid_df.groupBy("host", "core_hash").agg(
        F.min(array_distinct("subtrees.hash")).alias("hashes")
    )
    articles = materialize(articles.drop("core_hash"))
    host_page_counts = articles.groupBy("host").agg(count("*").alias("host_pages"))
    hash_counts = (
        articles.select("host", explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .count()
    )
    candidates = materialize(
        hash_counts.toDF("host", "hash", "pages").filter(
            f"pages >= {min(around.pages, within.pages)}"
        )
    )
    template_hashes = lookup_join(candidates, host_page_counts, ["host"]).filter(
        around.is_met() | within.is_met()
    )
    return template_hashes.groupBy("host").agg(
        collect_list(when(around.is_met(), col("hash"))).alias("around"),
        collect_list(when(within.is_met(), col("hash"))).alias("within"),
    )


def remove_templates(
    outlines: DataFrame, templates: DataFrame, use_markup: bool = True
) -> DataFrame:
    """Return the pages with their main `text` and their total (`n_blocks`) and `n_template_blocks` counts."""
    template_blocks_sql = """array_distinct(flatten(transform(
        filter(subtrees, at -> array_contains(if(at.in_core, within, around), at.hash)),
        at -> sequence(at.first, at.last))))"""
    joined_df = lookup_join(outlines, templates, ["host"], "left").withColumn(
        "template", expr(template_blocks_sql)
    )
    content_indices = array_except(transform("blocks", lambda _, i: i), "template")
    if use_markup:
        content_indices = array_except(content_indices, "furniture")
    output_cols = {
        "text": array_join(transform(content_indices, lambda i: col("blocks")[i]), " "),
        "n_blocks": size("blocks"),
        "n_template_blocks": size("template"),
    }
    temp_col = spare_name("extracted")
    extracted_df = joined_df.withColumn(
        temp_col, struct(*(value.alias(name) for name, value in output_cols.items()))
    )
    return (
        extracted_df.select("page.*", temp_col)
        .withColumns({name: col(temp_col)[name] for name in output_cols})
        .drop(temp_col)
    )


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    *,
    around: TemplateThreshold = AROUND_ARTICLE_THRESHOLD,
    within: TemplateThreshold = WITHIN_ARTICLE_THRESHOLD,
    use_markup: bool = True,
) -> DataFrame:
    """Replace each page's HTML with its main `text` (see `remove_templates`). Each page is parsed only once.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space. Null or
    empty HTML yields an empty string. Pages without a host have no template. Duplicate rows are counted once but
    all returned. If `use_markup` is False, boilerplate is detected by frequency only.
    """
    outlines = materialize(page_outlines(pages, url_col, html_col), compression="zstd")
    templates = materialize_with_cleanup(
        pages.sparkSession, lambda: find_templates(outlines, around, within)
    )
    return remove_templates(outlines, templates, use_markup)
