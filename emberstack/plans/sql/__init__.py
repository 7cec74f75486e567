"""SQL oracles (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module computes the result of the
query of that name over views named after the input tables; tests compare
the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


# Jobs that must end with the same rows as a batch query: the restartable
# runs, the streams and the run of the fire staging table.
SAME_RESULT_AS = {
    "inventory_gas_restart": "national_inventory_release",
    "inventory_stream_release": "national_inventory_release",
    "fire_year_restart": "national_fire_emissions_kt",
    "fire_raster_stream_annual": "country_dry_matter",
}


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    for name, same in SAME_RESULT_AS.items():
        out[name] = out[same]
    return dict(sorted(out.items()))
