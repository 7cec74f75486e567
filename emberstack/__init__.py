"""Spark-native preparation of historical emissions.

Two batch jobs turn raw inputs into consistent annual time series by
country, sector and gas:

* the national inventory release, from per-gas, per-country, per-sector
  inventory files wide by year, and
* the open-fire release, from yearly gridded fire files (dry matter burned
  split by fire type), regridded to a country mask and multiplied by
  emission factors.

Everything is expressed as DataFrame operators over long tables
(dimensions as string columns, ``year int``, ``value double``) so that
Catalyst plans the scans, joins and aggregates.
"""

__all__ = ["presets"]
