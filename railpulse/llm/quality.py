"""Line-first cleaning of documents.

Every line is judged on its own by punctuation, navigation and boilerplate
rules. Failing lines are removed, and a document is rejected when too much of
its text went with them, or when the whole text fails the length or repetition
rule. Everything is built-in column expressions over one row at a time, so the
job is a single scan without a shuffle and hot sources need no care.

Nulls and odd rows: a null text counts as having no words and no lines; such a
document fails the length rule. Rows repeat or tie without effect on each
other. Other columns of the input pass through and may have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import BLANK_RUN, BLANKS, read_table

SYMBOLS = "[#*$%&|<>]"

#: Separators between the entries of a menu, as words of their own.
MENU_SEPARATOR = r"(?:^|\s)[|•·»›>](?=\s|$)"

#: Two or more marks closing a word.
STACKED_MARKS = r"(?:[!?]{2,}|[#*$%&]{2,})(?=\s|$)"

#: Lines that belong to a page's frame rather than to its text.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|"
    r"(?:accept|use[sd]?) cookies|enable javascript|javascript is disabled|lorem ipsum|"
    r"skip to (?:main )?content|sign in\b|log in\b|subscribe to our newsletter|share on (?:facebook|twitter)|"
    r"powered by \w+|copyright (?:\(c\)|©|\d{4}))"
)

#: Entries of a menu that stand on a line of their own.
MENU_ENTRY = r"(?i)^\s*(?:home|about(?: us)?|contact(?: us)?|site ?map|faq|my account|back to top|main menu|next page|previous page)\s*$"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    min_words: int = 50
    max_repeated_percent: int = 50
    #: Menu separators per 100 words above which a line is navigation, from two separators on.
    max_separator_percent: int = 20
    #: Words per 100 with stacked marks ("de%%%", "WAS!!") above which punctuation is noise.
    max_marked_percent: int = 30
    #: Boilerplate phrases condemn a line if they make up at least this share of its words; prose may mention one.
    min_boilerplate_percent: int = 50
    #: A document that loses more than this share of its word characters is rejected.
    max_lost_percent: int = 50


def words(text: Column) -> Column:
    return F.filter(F.split(text, BLANK_RUN), lambda w: w != "")


def _word_chars(lines: Column) -> Column:
    """Code points of the lines' words."""
    return F.char_length(F.translate(F.array_join(lines, ""), BLANKS, ""))


def _window_hashes(word_list: Column) -> Column:
    """(hash, start) of every three-word window, sorted, so that equal windows are neighbours."""
    starts = F.when(F.size(word_list) < 3, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.size(word_list) - 3))
    window = lambda i: F.xxhash64(F.get(word_list, i), F.get(word_list, i + 1), F.get(word_list, i + 2))
    return F.sort_array(F.transform(starts, lambda i: F.struct(window(i).alias("hash"), i.alias("start"))))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs at least twice, given the sorted windows."""
    same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
    twins = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
    return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda x: F.array(x["start"], x["start"] + 1, x["start"] + 2)))))


def line_fails(line: Column, rules: LineRules) -> Column:
    """Whether a line breaks one of the three line rules; blank lines never do.

    Each rule first looks for its characters at all, so that prose costs one
    plain scan a rule; Spark skips the right side of ``&`` where the left is false.
    """
    n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    marked = F.regexp_count(line, F.lit(STACKED_MARKS))
    navigation = line.rlike("[|•·»›>]") & (separators >= 2) & (separators * 100 > n_words * rules.max_separator_percent)
    punctuation = (
        line.rlike("[!?#*$%&]{2}") & (marked >= 2) & (marked * 100 > n_words * rules.max_marked_percent)
    )
    others = F.regexp_count(F.regexp_replace(line, BOILERPLATE, ""), F.lit(r"[^\x20\x09-\x0D]*\w[^\x20\x09-\x0D]*"))
    boilerplate = line.rlike(BOILERPLATE) & ((n_words - others) * 100 >= n_words * rules.min_boilerplate_percent)
    return navigation | punctuation | boilerplate | ((F.char_length(line) < 40) & line.rlike(MENU_ENTRY))


def judge_documents(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with one more struct column ``quality``, replacing a column of that name.

    Its fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, lost_chars (word characters on removed lines), kept and
    cleaned_text (the text without the removed lines; null for a null text).
    """
    # Arrays that several expressions read get a column of their own, so that they are built once.
    free = "_" * (1 + max(len(name) for name in docs.columns))
    step = lambda name: free + name
    col = lambda name: F.col(step(name))
    others = [F.col(f"`{name}`") for name in docs.columns if name != "quality"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select("*", text.alias(step("text")))
    split = split.withColumns({step("words"): words(col("text")), step("lines"): F.split(col("text"), "\n")})
    split = split.withColumns(
        {
            step("windows"): _window_hashes(col("words")),
            step("worded"): F.filter(col("lines"), lambda line: F.translate(line, BLANKS, "") != ""),
            step("removed"): F.filter(col("lines"), lambda line: line_fails(line, rules)),
        }
    )
    measures = {
        "n_words": F.size(col("words")),
        "word_chars": F.char_length(F.array_join(col("words"), "")),
        "n_symbols": F.regexp_count(col("text"), F.lit(SYMBOLS)),
        "n_dup_lines": F.size(col("worded")) - F.size(F.array_distinct(col("worded"))),
        "n_repeat_words": _repeated_words(col("windows")),
        "lost_chars": _word_chars(col("removed")),
    }
    measured = split.withColumns({step(name): value.cast("long") for name, value in measures.items()})
    base_failed = (col("n_words") < rules.min_words) | (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeated_percent
    )
    kept_lines = F.filter(col("lines"), lambda line: ~line_fails(line, rules))
    cleaned = F.when(F.size(col("removed")) == 0, F.col(text_col)).otherwise(F.array_join(kept_lines, "\n"))
    return measured.select(
        *others,
        F.struct(
            *(col(name).alias(name) for name in measures),
            base_failed.alias("base_failed"),
            (~base_failed & (col("lost_chars") * 100 <= col("word_chars") * rules.max_lost_percent)).alias("kept"),
            cleaned.alias("cleaned_text"),
        ).alias("quality"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    q = F.col("quality")
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
    return judge_documents(read_table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", *(q[name].alias(name) for name in fields)
    )
