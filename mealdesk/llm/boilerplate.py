"""Line deduplication by site-relative frequency.

A line is boilerplate on a site if it appears on more than a given fraction of that site's pages,
as menus, footers and notices do. A per-site threshold also detects the templates of small sites,
and preserves a sentence on sites where it is real content.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from mealdesk.llm.columns import WHITE_SPACE, bind, array_length, text_or_empty
from mealdesk.llm.tables import read_corpus_table
from mealdesk.operators.copies import count_duplicates
from mealdesk.operators.joins import lookup
from mealdesk.sources.workspace import materialize

# Patterns for non-rendered content, inline tags, and all remaining tags.
_HIDDEN_CONTENT = r"!--.*?(?:-->|\z)|(head|script|style)\b.*?(?:</\1\s*>|\z)"
_INLINE_TAG = r"/?(?:a|abbr|b|code|em|font|i|small|span|strong|sub|sup|u)\b[^<>]*>"
_BLOCK_TAG = r"<[a-zA-Z/!][^<>]*+>"

# Common named HTML entities. Any others are left undecoded.
_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
    "copy": "©",
    "reg": "®",
    "middot": "·",
    "ndash": "–",
    "mdash": "—",
    "hellip": "…",
    "euro": "€",
}


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate.

    A line is dropped if it appears on more than ``max_ratio`` of a site's pages and on at least
    ``min_pages`` of them. Without the minimum, a site with few pages would lose every line. With
    ``copies_count_once``, identical texts on a site count as one page, so a text crawled many
    times isn't mistaken for the site template and removed from all of its duplicates.
    """

    max_ratio: float = 0.02
    min_pages: int = 4
    copies_count_once: bool = False


def drop_boilerplate(
    pages: DataFrame, site_col: str = "host", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines from ``text``, grouping pages into sites by ``site_col``.

    All rows and columns are preserved, and ``n_lines`` and ``n_dropped_lines`` are added or
    replaced. Lines are split on line feeds and trimmed for comparison; blank lines are always
    kept. A line counts once per page, however often it occurs there. Every row counts as a page,
    including empty ones and, unless the rule says otherwise, duplicates. Null text stays null, a
    page with only boilerplate becomes empty, and rows with a null site are treated as one site.

    Only line hashes are counted and joined, and no single task gathers a site's pages or lines.
    """
    pages = pages.drop("n_lines", "n_dropped_lines")
    keyed = pages.select(
        "text",
        struct("*").dropFields("text").alias("others"),
        struct(xxhash64(site_col).alias("site"), xxhash64("text").alias("text")).alias(
            "page"
        ),
    )
    lines = split("text", "\n")
    hashed = keyed.select("page", transform(lines, _line_hash).alias("lines"))
    line_hashes = materialize(count_duplicates(hashed), "lines")
    positions_by_page = materialize(
        _find_boilerplate_positions(line_hashes, rule), "boilerplate"
    )

    drop_positions = col("places")

    def drop_lines(all_lines: Column) -> Column:
        keep_positions = array_except(
            sequence(lit(0), size(all_lines) - 1), drop_positions
        )
        return array_join(transform(keep_positions, lambda pos: all_lines[pos]), "\n")

    text = when(drop_positions.isNull(), col("text")).otherwise(bind(lines, drop_lines))
    columns = {name: col("others")[name] for name in pages.columns} | {"text": text}
    return lookup(keyed, positions_by_page, ["page"]).select(
        *(column.alias(name) for name, column in columns.items()),
        array_length(coalesce(lines, array())).alias("n_lines"),
        array_length(coalesce(drop_positions, array())).alias("n_dropped_lines"),
    )


def _line_hash(line: Column) -> Column:
    trimmed = btrim(line, lit(WHITE_SPACE))
    return bind(trimmed, lambda content: when(content != "", xxhash64(content)))


def _find_boilerplate_positions(
    line_hashes: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return the boilerplate line positions (``places``) of each distinct ``page`` that has any."""
    page_count = count("*") if rule.copies_count_once else F.sum("copies")
    site_sizes = line_hashes.groupBy("page.site").agg(page_count.alias("site_pages"))
    frequent_lines = (
        line_hashes.select(
            "page.site", "copies", explode(array_distinct("lines")).alias("line")
        )
        .groupBy("site", "line")
        .agg(page_count.alias("pages"))
        .filter(col("pages") >= rule.min_pages)
    )
    ratio = col("pages") / col("site_pages")
    boilerplate = lookup(frequent_lines, site_sizes, ["site"]).filter(
        ratio > rule.max_ratio
    )
    boilerplate = materialize(boilerplate.select("site", "line"), "frequent-lines")
    exploded_lines = posexplode("lines").alias("place", "line")
    occurrences = line_hashes.select("page", "page.site", exploded_lines).filter(
        "line IS NOT NULL"
    )
    return (
        lookup(occurrences, boilerplate, ["site", "line"], "left_semi")
        .groupBy("page")
        .agg(collect_list("place").alias("places"))
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.`` or the port, or null if it has no host."""
    host = regexp_extract(
        lower(url), r"^\s*[a-z+.-]+://(?:[^/?#]*@)?(?:www\.)?([^/:?#]*)", 1
    )
    return nullif(host, lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract visible text from HTML, one line per block element, including menus and footers."""
    text = regexp_replace(html, f"(?is)<(?:{_HIDDEN_CONTENT}|{_INLINE_TAG})", "")
    text = regexp_replace(text, f"{_BLOCK_TAG}(?:{_BLOCK_TAG})*+", "\n")
    parts = split(btrim(text, lit("\n")), "&")
    return array_join(transform(parts, _decode_entity), "")


def _decode_entity(part: Column, place: Column) -> Column:
    """Decode the leading HTML entity in ``part``, element ``place`` of a text split on ``&``."""
    name = substring_index(part, ";", 1)
    character = create_map(*map(lit, chain.from_iterable(_ENTITIES.items())))[name]
    decoded = concat(character, when(name != part, substr(part, length(name) + 2)))
    return when(place == 0, part).otherwise(coalesce(decoded, concat(lit("&"), part)))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every web page with its host's boilerplate lines removed."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_text(text_or_empty("html")).alias("text"),
    )
    return drop_boilerplate(pages)
