"""DuckDB SQL that computes the assembly stream's final table from the full source tables."""

from riskmill.schema import SOURCES

_FIRST_ARRIVALS = " UNION ALL ".join(
    f"SELECT batch, {source.key} AS customer_ref, '{source.name}' AS source,"
    f" min(received_at) AS arrived FROM {source.name} GROUP BY 1, 2"
    for source in SOURCES
)

APPLICATION_STATUS = f"""
SELECT batch, customer_ref, len(seen)::INT AS sources_seen,
    coalesce(array_to_string([
        name FOR name IN {sorted(source.name for source in SOURCES)}
        IF NOT list_contains(seen, name)], ','), '') AS awaited,
    first_received_at, IF(len(seen) = 6, last_arrived, NULL) AS completed_at
FROM (
    SELECT batch, customer_ref, list(source) AS seen, min(arrived) AS first_received_at,
        max(arrived) AS last_arrived
    FROM ({_FIRST_ARRIVALS}) WHERE customer_ref IS NOT NULL GROUP BY 1, 2)"""
