"""URL classification using per-host trees of path templates learned from labelled pages."""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.reuse import bind
from gaugeworks.session import materialize_table

_COUNT_COLUMNS = ("pages", "labelled", "bad")

# Matches the variable parts of a path: UUIDs, long hexadecimal ids and numbers.
_PATH_VARIABLE_PATTERN = (
    r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{16,}+\b|[0-9]+"
)

# Matches scripts, styles, comments and tags. An unclosed script, style or comment extends to the end of the page.
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1\s*>|$)|<!--.*?(-->|$)|<[^<>]*+>"


class Rule(NamedTuple):
    """A fixed `verdict`, allow or block, for the paths that start with `path` on `host` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    min_purity: float = 0.5,
    smoothing: float = 5.0,
    min_support: int = 5,
    min_z: float = 3.0,
    max_depth: int = 6,
) -> DataFrame:
    """Classify the `url` of every `page_id` as allow or block, learning from the nullable boolean label `bad`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The longest match in
    `rules` takes precedence, and ties prefer block over allow. If no rule matches, a URL is blocked when
    the purity of its template (see `learn_templates`) is below `min_purity`.

    The host follows the first `://`, ends at `/`, `?` or `#`, and has A-Z lower-cased. The path ends at
    `?` or `#`. Both are empty for a null URL or one without `://`. Every row is classified and counted,
    even with a null or duplicate id, and URLs may be of any length. Without labels, only rules can block.
    Other columns are ignored, and empty input returns no rows.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), F.col("bad").cast("boolean")
    )
    urls = materialize_table(
        urls.withColumn("shape", F.regexp_replace("path", _PATH_VARIABLE_PATTERN, "#")),
        "urls",
    )
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*"), F.count("bad"), F.count_if("bad")
    )
    templates = learn_templates(
        shapes.toDF("host", "shape", *_COUNT_COLUMNS),
        smoothing,
        min_support,
        min_z,
        max_depth,
    )

    rule = _match_longest_rule(rules)
    learned_verdict = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    verdicts = rule["name"].alias("rule"), F.coalesce(
        rule["verdict"], learned_verdict
    ).alias("verdict")
    return urls.join(templates, ["host", "shape"]).select(
        "page_id", "host", "path", *verdicts, "template", "purity"
    )


def learn_templates(
    shapes: DataFrame, smoothing: float, min_support: int, min_z: float, max_depth: int
) -> DataFrame:
    """Learn a `template` and its `purity` for each `host` and `shape` from `pages`, `labelled` and `bad` counts.

    A shape is a path with its numbers and ids replaced by `#`. The trees of all hosts are built together,
    one level per pass, so a large host is distributed over many tasks. A branch keeps its literal segment
    if it has at least `min_support` pages and either has no siblings or is an outlier: its bad-page rate is
    more than `min_z` standard errors from both that of all its siblings and that of the majority group
    (the mostly good or the mostly bad siblings, whichever have more labels). All other branches are merged
    into `*`, along with their subtrees. Levels deeper than `max_depth` are collapsed into one branch, `**`.

    Purity is the fraction of good pages, smoothed with `smoothing` pseudo-counts using the host's purity
    as the prior. The host's purity is smoothed towards the global rate in the same way.

    Aggregates are materialized before they are joined back, because adaptive query execution only splits
    a skewed join partition if the other side doesn't come directly from an aggregation.
    """
    segments = F.filter(F.split("shape", "/"), lambda segment: segment != "")
    shapes = materialize_table(
        shapes.withColumns({"segments": segments, "template": F.lit("")}), "shapes"
    )
    max_segments, labelled, bad = shapes.agg(
        F.max(F.size("segments")), F.sum("labelled"), F.sum("bad")
    ).first()
    for level in range(min(max_depth, max_segments or 0)):
        shapes = materialize_table(
            _extend_templates(shapes, level, min_support, min_z), "shapes"
        )
    suffix = (
        F.when(F.size("segments") > max_depth, "/**")
        .when(F.size("segments") == 0, "/")
        .otherwise("")
    )
    shapes = shapes.withColumn("template", F.concat("template", suffix))

    def purity(prior: Column | float) -> Column:
        return (F.col("labelled") - F.col("bad") + smoothing * prior) / (
            F.col("labelled") + smoothing
        )

    hosts = _sum_counts(shapes, "host").select(
        "host", purity(1 - bad / labelled if labelled else 1.0).alias("prior")
    )
    templates = _sum_counts(shapes, "host", "template").join(
        materialize_table(hosts, "hosts"), "host"
    )
    templates = templates.select(
        "host", "template", purity(F.col("prior")).alias("purity")
    )
    templates = materialize_table(templates, "templates")
    return shapes.select("host", "shape", "template").join(
        templates, ["host", "template"]
    )


def is_low_quality_page(
    html: Column | str, min_characters: int = 200, max_symbol_ratio: float = 0.08
) -> Column:
    """Return a weak label for a fetched page: whether its visible text is too short or has too many symbols.

    Null if `html` is null. Templates learned from this label classify a host's other URLs without fetching them.
    """

    def is_low_quality(visible_text: Column) -> Column:
        symbol_count = F.length(visible_text) - F.length(
            F.translate(visible_text, "!#$%&*+=@^_|~", "")
        )
        return (F.length(visible_text) < min_characters) | (
            symbol_count > max_symbol_ratio * F.length(visible_text)
        )

    return bind(F.regexp_replace(html, _MARKUP_PATTERN, ""), is_low_quality)


def _extend_templates(
    shapes: DataFrame, level: int, min_support: int, min_z: float
) -> DataFrame:
    """Append the segment at `level`, or a wildcard, to each template."""
    shapes = shapes.withColumn("segment", F.get("segments", level))
    children = _sum_counts(
        shapes.filter(F.col("segment").isNotNull()), "host", "template", "segment"
    )
    labelled, bad = F.col("labelled"), F.col("bad")
    mostly_bad = 2 * bad > labelled

    def sum_if(condition: Column) -> Column:
        return F.struct(
            *(
                F.sum(F.col(name) * condition.cast("int")).alias(name)
                for name in ("labelled", "bad")
            )
        )

    def is_significant(total_labelled: Column, total_bad: Column) -> Column:
        """Run a hypergeometric z-test of a branch against a population that includes it."""
        rate = F.try_divide(total_bad, total_labelled)
        fraction = F.try_divide(labelled, total_labelled)
        return (bad - rate * labelled) ** 2 > min_z**2 * labelled * rate * (
            1 - rate
        ) * (1 - fraction) + 1e-9

    parents = children.groupBy("host", "template").agg(
        F.count("*").alias("children"),
        sum_if(F.lit(True)).alias("all"),
        F.greatest(
            sum_if(mostly_bad).withField("kind", F.lit(True)),
            sum_if(~mostly_bad).withField("kind", F.lit(False)),
        ),
    )
    parents = materialize_table(
        parents.toDF("host", "template", "children", "all", "usual"), "nodes"
    )
    majority = F.col("usual")
    in_minority = (mostly_bad != F.col("usual.kind")).cast("int")
    matches_majority = (
        majority["labelled"] + in_minority * labelled > labelled
    ) & ~is_significant(
        majority["labelled"] + in_minority * labelled,
        majority["bad"] + in_minority * bad,
    )
    is_outlier = (
        is_significant(F.col("all.labelled"), F.col("all.bad")) & ~matches_majority
    )
    branches = children.filter(F.col("pages") >= min_support).join(
        parents, ["host", "template"]
    )
    literal_branches = branches.filter(is_outlier | (F.col("children") == 1))
    literal_branches = literal_branches.select(
        "host", "template", "segment", F.col("segment").alias("literal")
    )

    next_segment = F.when(
        F.col("segment").isNotNull(), F.coalesce("literal", F.lit("*"))
    )
    joined = shapes.join(
        materialize_table(literal_branches, "branches"),
        ["host", "template", "segment"],
        "left",
    )
    return joined.withColumn(
        "template", F.concat_ws("/", "template", next_segment)
    ).drop("segment", "literal")


def _sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _match_longest_rule(rules: Iterable[Rule]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(F.when(host_matches & F.col("path").startswith(rule.path), result))
    return F.coalesce(*cases, F.lit(None).cast("struct<name string, verdict string>"))
