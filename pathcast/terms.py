"""Key columns and run parameters shared by all modules."""

from enum import StrEnum

# Keys start with their highest-cardinality column, because Spark sorts fastest on the first one.
PATH = ("src_id", "dst_id", "archive_id")
PATH_ENDPOINTS = ("src_id", "dst_id")
SET_PATH = ("src_id", "dst_id", "set_id")
SERIES = (*SET_PATH, "block")
# Sets that differ only by model share the same series. ``lead_id`` identifies the first such set.
SHARED_SERIES = ("src_id", "dst_id", "lead_id", "block_key")
# A clause may evaluate to null, which is a valid block, so joins use a non-null key instead.
SERIES_KEY = (*SET_PATH, "block_key")
BLOCK_KEY = f"coalesce(bigint(block), {2**31}L) AS block_key"
BLOCK_FROM_KEY = "try_cast(block_key AS INT) AS block"

ADDRESSES = ("mon_ip", "src_ip", "dst_ip")
NODE_IDS = ("mon_id", "src_id", "dst_id")

# SQL predicate for unresolved node names. Older loaders stored 'reache' when a lookup timed out.
NEEDS_NAME = "node_ip <> '' AND (node_name IS NULL OR node_name IN (node_ip, 'reache'))"

# Deduplication keys for a test, before and after addresses are encoded as node ids.
TEST_KEY = ("unix_time", "archive_id", *ADDRESSES, "mkey")
ENCODED_TEST_KEY = ("unix_time", "archive_id", *NODE_IDS, "mkey")

# Two monitors can report the same path in the same second, so the id is the tiebreaker.
TIME_ORDER = ("unix_time", "measurement_id")

# Number of values in a full history window, and number of forecasts per origin.
HISTORY_LENGTH = 10
FORECAST_HORIZON = 4

# Standard normal quantiles for two-sided intervals, keyed by coverage percentage.
NORMAL_QUANTILES = {80: 1.281552, 95: 1.959964}


class Mode(StrEnum):
    """Selects which series a forecasting step processes."""

    DEFAULT = "default"
    CATCHUP = "catchup"
    CATCHUP_ONLY = "catchuponly"

    @property
    def phases(self) -> tuple[str, ...]:
        """The phases this mode processes, as defined by ``operators.state.PHASE_SQL``."""
        new_data_phases = (
            () if self is Mode.CATCHUP_ONLY else ("first", "missed", "latest")
        )
        catchup_phases = () if self is Mode.DEFAULT else ("catchup",)
        return new_data_phases + catchup_phases
