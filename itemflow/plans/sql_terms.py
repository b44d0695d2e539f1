"""SQL expressions shared by several query definitions."""

HAS_DAY_SQL = "BETWEEN -62135596800000000 AND 253402300799999999"


def day_sql(micros: str = "event_timestamp") -> str:
    """Return SQL that converts epoch microseconds to a UTC date, or null outside the years 1 to 9999."""
    return f"make_timestamp(CASE WHEN {micros} {HAS_DAY_SQL} THEN {micros} END)::DATE"


def iso_micros_sql(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp to epoch microseconds, or null for any other string."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hh_mm_pattern})"
    is_iso = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_iso} THEN epoch_us(TRY_CAST({text} AS TIMESTAMPTZ)) END)"


def finite_sum_sql(value: str, condition: str = "true") -> str:
    """Return SQL that sums the finite values in rows matching ``condition``, defaulting to 0 if there are none."""
    return f"coalesce(sum({value}) FILTER (isfinite({value}) AND {condition}), 0)"


def double_text_sql(value: str) -> str:
    """Return SQL that formats a double as a string the same way Spark does."""
    candidates = f"[printf('%.' || digits || 'e', {value}) FOR digits IN range(1, 17)]"
    shortest = f"[form FOR form IN {candidates} IF form::DOUBLE = {value}][1]"
    return rf"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN {value} = 0 OR (abs({value}) >= 0.001 AND abs({value}) < 1e7) THEN {value}::VARCHAR
        WHEN {value} IS NOT NULL THEN regexp_replace({shortest}, 'e\+?(-?)0*', 'E\1') END"""
