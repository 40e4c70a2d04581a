"""Flight table storage for the streaming status rules, laid out so a micro-batch rewrites only open flights."""

from pyspark.sql import DataFrame

from skyledger.sources.warehouse import Draft, Snapshot


def store_flights(draft: Draft, flights: DataFrame) -> None:
    """Append arrived flights and overwrite the table's ``open`` section with the rest."""
    draft.append("flight", flights.where("actual_arrival_time IS NOT NULL"))
    draft.append("flight", flights.where("actual_arrival_time IS NULL"), section="open")


def read_open_flights(snapshot: Snapshot) -> DataFrame:
    """Read the open flights without scanning the rest of the table."""
    return snapshot.read("flight", "open")
