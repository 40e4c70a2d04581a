"""Flight bundles: one record per new flight, with its airstrips, crew, positions and passengers as raw text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import try_cast_sql, literal_list_sql, cast_fails_sql
from skyledger.operators.claims import find_rejected_claimants
from skyledger.operators.joins import Lookup, salted_join, union_by_name
from skyledger.operators.ordered import explode_range, next_id, with_consecutive_ids
from skyledger.operators.positions import POSITION_KEY, get_known_positions
from skyledger.operators.rules import (
    ARRIVES_AFTER_DEPARTING,
    get_table_checks,
    passes_checks_sql,
)
from skyledger.schema import (
    BUNDLE_CREW,
    BUNDLE_POSITION_FIELDS,
    FIRST_TICKET_NUMBER,
    FLIGHT_TIMES,
    PASSENGER_DETAILS,
    TABLES,
    TIMESTAMP_TYPE,
    USAGE_TYPES,
)
from skyledger.session import materialize, side_by_side
from skyledger.sources.database import Database

# Rejection reasons in priority order; only the first that applies is reported.
REJECTION_REASONS = ("bad_value", "row_rule", "reference", "duplicate")

IS_VALID_PASSENGER = passes_checks_sql(
    [
        check
        for check in get_table_checks("passenger")
        if check.column in PASSENGER_DETAILS
    ]
)
_IS_VALID_POSITION = passes_checks_sql(
    [
        check
        for check in get_table_checks("airliner_position")
        if check.column in BUNDLE_POSITION_FIELDS
    ]
)
_IS_VALID_FLIGHT = f"{passes_checks_sql(get_table_checks('flight_bundle'))} AND ({ARRIVES_AFTER_DEPARTING})"

SEAT_COUNT_SQL = "sold_tickets + empty_tickets"
ISSUED_TICKETS = "issued_ticket"


def deduplicate_bundles(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``bundle_id`` and add the ``sold_tickets`` and ``empty_tickets`` counts."""
    sold_count = "bigint(coalesce(array_size(passengers), 0))"
    return feed.dropDuplicates(["bundle_id"]).selectExpr(
        "*",
        f"{sold_count} AS sold_tickets",
        f"greatest(tickets_num - {sold_count}, 0) AS empty_tickets",
    )


def extract_positions(bundles: DataFrame) -> DataFrame:
    """Explode positions and cast them to the position table's types, listing failed casts in ``failed_columns``."""
    dtypes = {
        name: TABLES["airliner_position"].columns[name]
        for name in BUNDLE_POSITION_FIELDS
    }
    failures = (
        f"IF({cast_fails_sql(f'item.{name}', dtypes[name])}, '{name}', NULL)"
        for name in sorted(dtypes)
    )
    return bundles.selectExpr(
        "bundle_id", "airliner_id", "posexplode(positions) AS (index, item)"
    ).selectExpr(
        "bundle_id",
        "index + 1 AS item_no",
        "airliner_id",
        *(
            f"{try_cast_sql(f'item.{name}', dtype)} AS {name}"
            for name, dtype in dtypes.items()
        ),
        f"array_compact(array({', '.join(failures)})) AS failed_columns",
    )


def extract_passengers(bundles: DataFrame, *columns: str) -> DataFrame:
    """Return one row per passenger, with a 1-based ``seat_no`` and the given bundle columns."""
    exploded = bundles.selectExpr(
        "bundle_id", *columns, "posexplode(passengers) AS (index, item)"
    )
    return exploded.selectExpr("bundle_id", *columns, "index + 1 AS seat_no", "item.*")


def build_tickets(bundles: DataFrame, *columns: str) -> DataFrame:
    """Build one ticket per passenger, then one per empty seat, numbered from the bundle's ``first_ticket_number``."""
    bundle_columns = ["first_ticket_number", *columns]
    sold = extract_passengers(bundles, *bundle_columns).selectExpr("*", "true AS sold")
    seat_counts = bundles.select(
        "bundle_id", *bundle_columns, "sold_tickets", "empty_tickets"
    )
    unsold = explode_range(
        seat_counts, "seat_no", "sold_tickets + 1", SEAT_COUNT_SQL
    ).selectExpr("*", "false AS sold")
    ticket_number = "first_ticket_number + seat_no - 1 AS ticket_number"
    return union_by_name([sold, unsold]).selectExpr(
        ticket_number, "bundle_id", "seat_no", "sold", "passport_number", *columns
    )


def _extract_airstrips(bundles: DataFrame, key: str) -> DataFrame:
    links = (
        f"named_struct('airstrip_id', {usage}_airstrip_id, 'usage_type', '{usage}')"
        for usage in USAGE_TYPES
    )
    return bundles.selectExpr(key, f"inline(array({', '.join(links)}))")


def _extract_crew(bundles: DataFrame, key: str) -> DataFrame:
    return bundles.selectExpr(
        key, f"explode(array({', '.join(BUNDLE_CREW)})) AS employee_id"
    )


def _with_converted_times(bundles: DataFrame) -> DataFrame:
    return bundles.withColumns(
        {name: F.expr(try_cast_sql(name, TIMESTAMP_TYPE)) for name in FLIGHT_TIMES}
    )


def _filter_existing_keys(
    items: DataFrame, table: DataFrame, key: list[str]
) -> DataFrame:
    """Return the items whose key exists in a much larger table.

    The table is scanned without being shuffled, unless there are too many items to broadcast their keys.
    """
    existing_keys = Lookup(items.select(key).distinct(), *key).attach(
        table.select(key).distinct(), key[-1], "left_semi"
    )
    return salted_join(items, existing_keys, key, "bundle_id", "left_semi")


def _validate_bundles(db: Database, bundles: DataFrame) -> DataFrame:
    """Validate each bundle independently and return the highest-priority ``reason`` for each invalid one."""
    crew = f"array({', '.join(BUNDLE_CREW)})"
    has_duplicates = f"""takeoff_airstrip_id = landing_airstrip_id OR size(array_distinct({crew})) < size({crew})
        OR array_size(array_distinct(passengers.passport_number)) < array_size(passengers)
        OR array_size(array_distinct(transform(positions, item -> {try_cast_sql("item.time", TIMESTAMP_TYPE)})))
           < array_size(positions)"""
    has_bad_times = " OR ".join(
        cast_fails_sql(name, TIMESTAMP_TYPE) for name in FLIGHT_TIMES
    )
    positions = extract_positions(bundles)
    passengers = extract_passengers(bundles)
    with side_by_side(bundles.sparkSession) as submit:
        existing_passports = submit(
            _filter_existing_keys, passengers, db.passenger, ["passport_number"]
        )
        existing_positions = submit(
            _filter_existing_keys, positions, get_known_positions(db), POSITION_KEY
        )
    checks = [
        (
            _with_converted_times(
                bundles.selectExpr("*", f"{has_bad_times} AS has_bad_times")
            ),
            f"""CASE WHEN has_bad_times THEN 'bad_value' WHEN NOT ({_IS_VALID_FLIGHT}) THEN 'row_rule'
                     WHEN {has_duplicates} THEN 'duplicate' END""",
        ),
        (
            positions,
            f"CASE WHEN size(failed_columns) > 0 THEN 'bad_value' WHEN NOT ({_IS_VALID_POSITION}) THEN 'row_rule' END",
        ),
        (passengers.where(f"NOT ({IS_VALID_PASSENGER})"), "'row_rule'"),
        (bundles.join(db.airliner, "airliner_id", "left_anti"), "'reference'"),
        (
            _extract_airstrips(bundles, "bundle_id").join(
                db.airstrip, "airstrip_id", "left_anti"
            ),
            "'reference'",
        ),
        (
            _extract_crew(bundles, "bundle_id").join(
                db.employee, "employee_id", "left_anti"
            ),
            "'reference'",
        ),
        (existing_passports.result(), "'duplicate'"),
        (existing_positions.result(), "'duplicate'"),
    ]
    reasons = f"array{literal_list_sql(REJECTION_REASONS)}"
    ranks = union_by_name(
        df.selectExpr("bundle_id", f"array_position({reasons}, {reason}) AS rank")
        for df, reason in checks
    )
    rejections = ranks.groupBy("bundle_id").agg(
        F.expr(f"try_element_at({reasons}, int(min(rank))) AS reason")
    )
    return rejections.where("reason IS NOT NULL")


def find_rejected_bundles(db: Database, bundles: DataFrame) -> DataFrame:
    """Return the ``bundle_id`` and ``reason`` of each bundle that is rejected when loading in ID order.

    A bundle is rejected if it fails validation or shares a passport or position with an earlier accepted bundle.
    """
    validation_errors = materialize(_validate_bundles(db, bundles))
    valid = bundles.join(validation_errors, "bundle_id", "left_anti")
    claims = union_by_name(
        [
            extract_passengers(valid).selectExpr(
                "bundle_id AS claimant", "concat('passport ', passport_number) AS claim"
            ),
            extract_positions(valid).selectExpr(
                "bundle_id AS claimant", "concat(airliner_id, ' at ', time) AS claim"
            ),
        ]
    )
    return validation_errors.union(
        find_rejected_claimants(claims).selectExpr("claimant", "'duplicate'")
    )


def next_ticket_number(db: Database) -> int:
    """Return the next ticket number after all stored flight tickets and all tickets issued for bundles."""
    ticket_tables = (
        db[name] for name in ("flight_ticket", ISSUED_TICKETS) if name in db
    )
    return next_id("ticket_number", *ticket_tables, first=FIRST_TICKET_NUMBER)


def assign_surrogate_keys(db: Database, accepted_bundles: DataFrame) -> DataFrame:
    """Add ``flight_id``, ``first_passenger_id`` and ``first_ticket_number``, continuing from the existing keys."""
    with side_by_side(accepted_bundles.sparkSession) as submit:
        flight_id = submit(next_id, "flight_id", db.flight)
        passenger_id = submit(next_id, "passenger_id", db.passenger)
        ticket_number = submit(next_ticket_number, db)
    return with_consecutive_ids(
        accepted_bundles,
        ["bundle_id"],
        flight_id=(flight_id.result(), "1"),
        first_passenger_id=(passenger_id.result(), "sold_tickets"),
        first_ticket_number=(ticket_number.result(), SEAT_COUNT_SQL),
    )


def build_flight_rows(flights: DataFrame) -> dict[str, DataFrame]:
    """Build flight and link table rows from new flights that have a bundle's airstrip and crew columns."""
    rows_by_table = {
        "flight": flights,
        "flight_airstrip": _extract_airstrips(flights, "flight_id"),
        "flight_employee": _extract_crew(flights, "flight_id"),
    }
    return {
        name: df.select(*TABLES[name].columns) for name, df in rows_by_table.items()
    }


def build_table_rows(bundles: DataFrame) -> dict[str, DataFrame]:
    """Build new rows for the flight, link, passenger and ticket tables from bundles with surrogate keys."""
    passenger_id = "first_passenger_id + seat_no - 1"
    passengers = extract_passengers(bundles, "first_passenger_id")
    tickets = build_tickets(bundles, "flight_id", "first_passenger_id")
    return build_flight_rows(_with_converted_times(bundles)) | {
        "passenger": passengers.selectExpr(
            f"{passenger_id} AS passenger_id", *PASSENGER_DETAILS
        ),
        "flight_ticket": tickets.selectExpr(
            "ticket_number",
            "flight_id",
            f"IF(sold, {passenger_id}, NULL) AS passenger_id",
        ),
    }
