"""Column functions for ids, text cleaning, titles, dates and franchise tags.

All of them are built from Spark's own expressions, so they run inside the
JVM (most inside whole-stage code generation) and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix removed from export links to get the video id.
WATCH_PREFIX = "https://www.tube.example/watch?v="

# Starts of links that name a video, whatever parameters follow.
VIDEO_LINKS = (WATCH_PREFIX, "https://www.tube.example/shorts/")

# Unicode white space as Python's str.isspace() defines it: tab to carriage
# return, the four information separators U+001C-U+001F, space, U+0085,
# no-break space, ogham space mark, U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic
# space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Characters that text cleaning keeps: letters, numbers, separators
# (category Z), tab, U+000B, U+000C, carriage return, U+001C-U+001F, U+0085
# and the punctuation [ ] " : . , /.  Everything else, the line feed
# included, is deleted.
CLEAN_DROP = r'[^\p{L}\p{N}\p{Z}\t\x{B}\f\r\x{1C}-\x{1F}\x{85}\[\]":.,/]'

# Labels of the tagging result.
NO_PROJECT = "none"
COMPILATION = "сборник"
COLLECTION_SEPARATOR = "|"

# Exact layout of export publish times.
PUBLISH_FORMAT = "yyyy-MM-dd HH:mm:ss"
PUBLISH_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Strip Unicode white space (tabs, no-break spaces...) at both ends."""
    return F.regexp_replace(_col(c), rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def rstrip_whitespace(c: Column | str) -> Column:
    """Strip Unicode white space at the right end only."""
    return F.regexp_replace(_col(c), rf"{WHITESPACE_CLASS}+\z", "")


def video_id(url: Column | str, prefix: str = WATCH_PREFIX) -> Column:
    """Video id of an export link: the watch prefix removed, then stripped.

    Every occurrence of the prefix is removed; other link shapes and extra
    parameters pass through unchanged.  Case is kept.
    """
    return strip_whitespace(F.replace(_col(url), F.lit(prefix), F.lit("")))


def own_video_id(url: Column | str) -> Column:
    """The id that all links to one video share: parameters and what else follows it are left out.

    It reaches up to the first ``&``, ``?``, ``#``, ``/`` or white space.  Links of another
    shape keep the id of ``video_id``.
    """
    link = strip_whitespace(url)
    own = video_id(url)
    for prefix in VIDEO_LINKS:
        rest = F.substring(link, len(prefix) + 1, 1 << 30)
        own = F.when(F.startswith(link, F.lit(prefix)), F.regexp_replace(rest, rf"(?s)[&?#/{WHITESPACE_CLASS[1:-1]}].*", "")).otherwise(own)
    return own


def clean_text(text: Column | str) -> Column:
    """Keep letters, numbers, spaces and ``[ ] " : . , /``; drop line feeds."""
    return F.regexp_replace(_col(text), CLEAN_DROP, "")


def title(clean: Column | str) -> Column:
    """Text before the first ``]`` (all of it if none), minus its first character."""
    return F.substring(F.substring_index(_col(clean), "]", 1), 2, 1 << 30)


def rules_array(rules) -> Column:
    """Scalar subquery: the usable rules as one array ordered by ``rule_no``.

    Rules with a null or empty key are left out, because an empty key would
    match every title.  Keys and projects are kept exactly as stored.
    """
    usable = rules.where(F.col("key").isNotNull() & (F.length("key") > 0))
    return usable.select(
        F.coalesce(
            F.sort_array(F.collect_list(F.struct("rule_no", "key", "project"))),
            F.array().cast("array<struct<rule_no:int,key:string,project:string>>"),
        )
    ).scalar()


def _walk(name: Column, rules: Column, record) -> Column:
    """Fold the ordered rules over a lower-cased name.

    On each hit the key is recorded and every occurrence of it is deleted
    from the rest of the name before the next rule is tried, so a hit can
    hide a later key or create one by joining the text around it.
    """
    start = F.struct(F.lower(name).alias("rest"), F.array().cast("array<string>").alias("hits"))

    def step(acc, r):
        hit = F.contains(acc["rest"], r["key"])
        return F.when(
            hit,
            F.struct(
                F.replace(acc["rest"], r["key"], F.lit("")).alias("rest"),
                F.array_append(acc["hits"], record(r)).alias("hits"),
            ),
        ).otherwise(acc)

    return F.aggregate(rules, start, step)["hits"]


def match_projects(name: Column | str, rules: Column) -> Column:
    """Distinct projects of the rules that fire on ``name``, in firing order.

    A rule without a project still fires and deletes its key, but adds no
    project.
    """
    hits = F.array_distinct(_walk(_col(name), rules, lambda r: r["project"]))
    return F.filter(hits, lambda p: p.isNotNull())


def fired_rules(name: Column | str, rules: Column) -> Column:
    """``rule_no`` of every rule that fires on ``name`` during the walk."""
    return _walk(_col(name), rules, lambda r: r["rule_no"].cast("string"))


def project_label(projects: Column | str) -> Column:
    """'none' for no project, the project for one, 'сборник' for several."""
    p = _col(projects)
    n = F.coalesce(F.size(p), F.lit(0))
    return (F.when(n == 0, F.lit(NO_PROJECT))
            .when(n == 1, F.element_at(p, 1))
            .otherwise(F.lit(COMPILATION)))


def project_collection(projects: Column | str) -> Column:
    """'none' below two projects, else the projects sorted and joined by '|'."""
    p = _col(projects)
    n = F.coalesce(F.size(p), F.lit(0))
    return F.when(n < 2, F.lit(NO_PROJECT)).otherwise(
        F.array_join(F.array_sort(p), COLLECTION_SEPARATOR))


def publish_date(value: Column | str) -> Column:
    """Date part of an exact ``yyyy-MM-dd HH:mm:ss`` value, else null."""
    v = _col(value)
    parsed = F.try_to_timestamp(v, F.lit(PUBLISH_FORMAT))
    return F.when(v.rlike(PUBLISH_SHAPE), F.to_date(parsed))


def days_between(new: Column | str, old: Column | str) -> Column:
    """Signed whole days from ``old`` to ``new``."""
    return F.datediff(_col(new), _col(old)).cast("long")


def normalize_path(path: Column | str) -> Column:
    """Turn backslashes into forward slashes."""
    return F.replace(_col(path), F.lit("\\"), F.lit("/"))


def tag_columns(raw_text: Column | str, rules: Column) -> dict[str, Column]:
    """Cleaned text, title and the two tag columns for a raw export text.

    A null text gives null text and title and the tag 'none'.
    """
    text = clean_text(raw_text)
    name = title(text)
    projects = match_projects(name, rules)
    return {
        "text": text,
        "reel_name": name,
        "cartoon": F.when(name.isNull(), F.lit(NO_PROJECT)).otherwise(project_label(projects)),
        "cartoon_collection": F.when(name.isNull(), F.lit(NO_PROJECT)).otherwise(
            project_collection(projects)),
    }
