"""Cheap, language-agnostic quality labels for fetched pages, using heuristics on the main text.

No word blocklist is used, and site boilerplate is ignored: menus, footers, sidebars, scripts and
styles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, regexp_replace, trim

# HTML elements whose contents are excluded from the main text.
BOILERPLATE_TAGS = "head|script|style|noscript|template|nav|header|footer|aside|form"

MIN_LETTERS = 100
# Upper bounds for normal prose, relative to its letter count.
MAX_SYMBOL_RATIO = 0.07
MAX_UPPERCASE_RATIO = 0.4
MAX_REPETITION_RATIO = 0.2


def extract_main_text(html: Column) -> Column:
    """Extract the article text, falling back to the body, with markup collapsed to single spaces.

    An unclosed element extends to the end of the page. Each HTML entity counts as one symbol.
    """
    boilerplate_pattern = (
        rf"(?is)<(?:!--.*?(?:-->|\z)|({BOILERPLATE_TAGS})\b.*?(?:</\1\s*>|\z))"
    )
    body = regexp_replace(html, boilerplate_pattern, " ")
    from_first_article = regexp_replace(body, r"(?is)\A.*?(?=<(?:main|article)\b)", "")
    articles = regexp_replace(
        from_first_article, r"(?is)\A(.*</(?:main|article)>).*", "$1"
    )
    plain_text = regexp_replace(
        regexp_replace(articles, "<[^<>]*+>", " "), r"&#?\w{1,8};", "&"
    )
    return trim(regexp_replace(plain_text, r"\s\s++|[^\S ]", " "))


def with_junk_label(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``is_bad``, which is null when ``html`` is null.

    A page is bad if its main text is too short, or has too many symbols, uppercase letters or
    consecutively repeated words.
    """
    text, n_letters = col("text"), col("letters")

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    is_bad = (
        (n_letters < MIN_LETTERS)
        | (
            count_matching_chars(r"[^\p{L}\p{M}\p{N} .,'\"。、，]++")
            > MAX_SYMBOL_RATIO * n_letters
        )
        | (count_matching_chars(r"\p{Lu}++") > MAX_UPPERCASE_RATIO * n_letters)
        | (
            count_matching_chars(r"(?<![^ ])([^ ]++) (?=\1(?![^ ]))")
            > MAX_REPETITION_RATIO * n_letters
        )
    )
    return (
        pages.select("page_id", "url", extract_main_text(col("html")).alias("text"))
        .withColumn("letters", count_matching_chars(r"\p{L}++"))
        .select("page_id", "url", is_bad.alias("is_bad"))
    )
