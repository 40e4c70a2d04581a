"""Point-in-time matching of captured URLs against blocklists and allowlists, using only built-in Spark functions.

Each list is a change log of timestamped entries. An entry's ``pattern`` is a URL with an optional scheme:

- ``example.com`` matches that host and its subdomains;
- ``example.com/a`` matches that path and its subpaths, on that exact host;
- ``example.com/a?b=1`` matches only that URL.

Matching ignores the scheme, user, port, fragment, host case, and repeated or trailing slashes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import DAY
from skyledger.llm.frames import pack_row, unpack_row
from skyledger.operators.joins import Lookup, as_of_join
from skyledger.operators.ordered import slice_by_time, with_previous
from skyledger.session import materialize

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)\??([^#]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``pattern``, ``action``, ``category``, ``listed_at``, ``expires_at``) to disjoint intervals.

    A ``block`` or ``allow`` is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
    It ends when it expires or the next entry for its ``rule`` is listed. A ``remove`` only closes the previous interval.

    Entries without a host, a timestamp or a known action are ignored. Ties on rule and timestamp are broken by highest
    action priority, then latest expiry, then greatest category, so duplicate rows do not affect the result.
    """
    priority = f"array_position(array{ACTIONS}, action)"
    ranking_key = f"struct({priority} AS strength, expires_at IS NULL AS lasting, expires_at, category, action)"
    changes = (
        entries.selectExpr(
            _parse_url_sql("pattern"),
            "action",
            "category",
            "CAST(listed_at AS timestamp_ntz) AS valid_from",
            "CAST(expires_at AS timestamp_ntz) AS expires_at",
        )
        .where(
            f"size(address.labels) > 0 AND valid_from IS NOT NULL AND {priority} > 0"
        )
        .groupBy(
            F.expr(
                f"{_rule_key_sql('address.labels', 'address.segments')} || address.query AS rule"
            ),
            "valid_from",
        )
        .agg(F.expr(f"max({ranking_key}) AS terms"))
    )
    sliced_changes = slice_by_time(changes, "valid_from", newest_first=True)
    return (
        with_previous(sliced_changes, ["rule"], [F.desc("valid_from")], ["valid_from"])
        .withColumn("valid_to", F.least("previous.valid_from", "terms.expires_at"))
        .where(
            "terms.action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
        )
        .select("rule", "valid_from", "valid_to", "terms.action", "terms.category")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture (``url``, ``fetched_at``) to the most specific rule that was valid at fetch time.

    Returns every row with a ``blocked`` flag and the matched ``rule``, ``action``, ``category``, ``valid_from`` and
    ``valid_to`` (null if no rule matched). Existing columns with these names are replaced.

    A capture with no timestamp, or with a null, empty or hostless URL, matches nothing and is not blocked. URLs are
    never truncated. Duplicate rows get the same result. An empty list blocks nothing; empty input returns no rows.
    """
    intervals = materialize(build_validity_intervals(entries))
    keyed = pack_row(captures).selectExpr(
        "row", "row.url", "CAST(row.fetched_at AS timestamp_ntz) AS fetched_at"
    )
    rules = Lookup(
        intervals.select("rule").distinct(), "rule", extra_bytes="octet_length(rule)"
    )
    candidates = materialize(
        rules.attach(
            _expand_candidate_rules(keyed, rules.table), "url, fetched_at", "left_semi"
        )
    )

    # Deduplicate by rule and fetch time, and bucket the as-of join by day, to limit skew from high-volume hosts.
    lookup_keys = candidates.select("rule", "fetched_at").distinct()
    active_rules = as_of_join(
        lookup_keys, intervals, ["rule"], "fetched_at", "valid_from", DAY
    ).where("valid_from IS NOT NULL AND (valid_to IS NULL OR fetched_at < valid_to)")
    byte_size_sql = "octet_length(concat_ws('', {}))"
    active_rule_lookup = Lookup(
        active_rules,
        "rule",
        "fetched_at",
        extra_bytes=byte_size_sql.format("rule, category"),
    )
    decision_columns = ["rule", "action", "category", "valid_from", "valid_to"]
    # Rules that match the same URL are nested, so the longest is the most specific.
    decisions = (
        active_rule_lookup.attach(candidates, "url", "inner")
        .groupBy("url", "fetched_at")
        .agg(F.max_by(F.struct(*decision_columns), F.length("rule")).alias("decision"))
        .select("url", "fetched_at", "decision.*")
    )
    decisions = Lookup(
        decisions,
        "url",
        "fetched_at",
        extra_bytes=byte_size_sql.format("url, rule, category"),
    )
    flagged = decisions.attach(keyed, "url").withColumn(
        "blocked", F.expr("action <=> 'block'")
    )
    return unpack_row(flagged, "blocked", *decision_columns)


def _expand_candidate_rules(captures: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each capture into the rule keys that could match it, up to the maximum depth of the listed rules."""
    max_labels, max_segments = rules.selectExpr(
        "coalesce(max(regexp_count(rule, '[.]')), 0) + 1",
        "coalesce(max(regexp_count(rule, '/')), 0)",
    ).first()
    domains = f"transform(slice(labels, 1, {max_labels}), (label, i) -> array_join(slice(labels, -i - 1, i + 1), '.'))"
    paths = f"transform(slice(segments, 1, {max_segments}), (part, i) -> {_rule_key_sql('labels', 'slice(segments, 1, i + 1)')})"
    exact = f"array({_rule_key_sql('labels', 'segments')} || query)"
    return (
        captures.where("fetched_at IS NOT NULL")
        .selectExpr("url", "fetched_at", _parse_url_sql("url"))
        .select("url", "fetched_at", "address.*")
        .selectExpr(
            "url",
            "fetched_at",
            f"explode(array_distinct(concat({domains}, {paths}, {exact}))) AS rule",
        )
    )


def _parse_url_sql(url: str) -> str:
    host, path, query = (
        f"regexp_extract({url}, r'{_URL_PATTERN}', {group})" for group in (1, 2, 3)
    )
    return f"""struct(
        array_remove(split(lower({host}), '[.]'), '') AS labels,
        array_remove(split({path}, '/'), '') AS segments,
        coalesce('?' || nullif({query}, ''), '') AS query) AS address"""


def _rule_key_sql(labels: str, segments: str) -> str:
    return f"concat_ws('/', array_join({labels}, '.'), {segments})"
