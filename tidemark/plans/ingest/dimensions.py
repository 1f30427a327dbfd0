"""Dimension tables: exchanges, markets and trading rules. Surrogate keys are immutable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, split

from tidemark.operators.merge import upsert
from tidemark.operators.numbering import with_consecutive_ids
from tidemark.operators.picking import first_per_key
from tidemark.plans.ingest.routing import with_exchange_ids
from tidemark.plans.responses.flatten import ARRIVAL_ORDER, explode_markets
from tidemark.schemas import EXCHANGES, MARKET_CONFIG, MARKETS, TRADING_RULES
from tidemark.sources.store import Store, StoredTable

# The order in which exchanges appear in the collector's settings.
SETTINGS_ORDER = ("started_at", "run_id", "pos")

_CONFIG_FROM_ENTRY = {
    **{name: name for name in ("market_id", *TRADING_RULES)},
    "fetched_at": "last_updated",
    "payload_id": "source_id",
    "pos": "source_pos",
}


def listed_exchanges(collector_runs: DataFrame) -> DataFrame:
    """Explode each run's comma-separated exchange list into ``pos`` and verbatim ``name``."""
    names = posexplode(split("exchange_list", ",")).alias("pos", "name")
    return collector_runs.select("run_id", "started_at", names)


def register_exchanges(store: Store, collector_runs: DataFrame) -> DataFrame:
    """Register the exchanges listed in the collector's settings, and return the new ones."""
    return _register_new_keys(
        store[EXCHANGES], listed_exchanges(collector_runs), SETTINGS_ORDER
    )


def register_responding_exchanges(store: Store, configs: DataFrame) -> DataFrame:
    """Register the exchanges that sent a configuration, and return the new ones."""
    names = configs.withColumnRenamed("exchange", "name")
    return _register_new_keys(store[EXCHANGES], names, ["fetched_at", "payload_id"])


def listed_markets(configs: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Explode registered exchanges' configurations into market entries with ``exchange_id``."""
    return explode_markets(
        with_exchange_ids(configs, exchanges).filter("exchange_id IS NOT NULL")
    )


def refresh_markets(store: Store, configs: DataFrame) -> None:
    """Insert the new markets of registered exchanges, and upsert the rules of all listed ones."""
    register_markets(store, configs)
    update_rules(store, configs)


def register_markets(store: Store, configs: DataFrame) -> None:
    """Insert the new markets listed in the configurations of registered exchanges."""
    _register_new_keys(
        store[MARKETS], listed_markets(configs, store[EXCHANGES].read()), ARRIVAL_ORDER
    )


def update_rules(store: Store, configs: DataFrame) -> None:
    """Upsert the latest trading rules of the registered markets listed in the configurations."""
    entries = listed_markets(configs, store[EXCHANGES].read())
    upsert(
        store[MARKET_CONFIG],
        entries.join(store[MARKETS].read(), list(MARKETS.key)),
        mapping=_CONFIG_FROM_ENTRY,
        version=["last_updated", *MARKET_CONFIG.lineage],
    )


def get_stored_listings(store: Store, configs: DataFrame) -> DataFrame:
    """Return the stored id and rules of each market listed in any of the configurations."""
    keys = (
        listed_markets(configs, store[EXCHANGES].read()).select(*MARKETS.key).distinct()
    )
    matched_markets = store[MARKETS].read().join(keys, keys.columns, "left_semi")
    return matched_markets.join(store[MARKET_CONFIG].read(), "market_id")


def assign_surrogate_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the keys missing from ``existing``, with the next ids in order of first occurrence."""
    (id_column,) = set(existing.columns) - set(key)
    deduplicated = first_per_key(incoming.select(*key, *order), key, order)
    new_rows = deduplicated.join(existing, list(key), "left_anti")
    return with_consecutive_ids(new_rows, order, id_column, taken=existing).select(
        *existing.columns
    )


def _register_new_keys(
    target: StoredTable, incoming: DataFrame, order: Sequence[str]
) -> DataFrame:
    new_rows = assign_surrogate_keys(incoming, target.read(), target.table.key, order)
    return new_rows if new_rows.isEmpty() else target.append(new_rows)
