"""Domain constants shared by the inventory and fire jobs.

Every constant is a default argument somewhere; callers may pass their own.
"""

from __future__ import annotations

# The ten gases both releases report.
GASES = ("BC", "CH4", "CO", "CO2", "N2O", "NH3", "NMVOC", "NOx", "OC", "SO2")

# Inventory countries reported together: merged label -> member labels.
COUNTRY_MERGES = {
    "isr_pse": ("isr", "pse"),
    "sdn_ssd": ("sdn", "ssd"),
    "srb_ksv": ("srb", "srb (kosovo)"),
}

# Label of the global total row.
WORLD = "World"

# Inventory output units per gas. N2O has no entry, so its unit stays null.
INVENTORY_UNITS = {
    "BC": "Mt BC/yr",
    "CH4": "Mt CH4/yr",
    "CO": "Mt CO/yr",
    "CO2": "Mt CO2/yr",
    "NH3": "Mt NH3/yr",
    "NMVOC": "Mt NMVOC/yr",
    "NOx": "Mt NOx/yr",
    "OC": "Mt OC/yr",
    "SO2": "Mt SO2/yr",
}

# The same table with the N2O unit filled in.
INVENTORY_UNITS_WITH_N2O = {**INVENTORY_UNITS, "N2O": "Mt N2O/yr"}

# Inventory year columns are named X<year>.
INVENTORY_YEAR_PREFIX = "X"
INVENTORY_FIRST_YEAR = 1900
INVENTORY_LAST_YEAR = 2022

# Fire types of the gridded fire files, in code point order.
FIRE_TYPES = ("AGRI", "BORF", "DEFO", "PEAT", "SAVA", "TEMF")

# Fire type -> release sector.
FIRE_SECTORS = {
    "AGRI": "Agricultural Waste Burning",
    "BORF": "Forest Burning",
    "DEFO": "Forest Burning",
    "TEMF": "Forest Burning",
    "PEAT": "Peat Burning",
    "SAVA": "Grassland Burning",
}

# Gas names used in the fire release variables.
FIRE_GAS_NAMES = {"SO2": "Sulfur", "NMVOC": "VOC"}

# Bases on which the NMVOC factor can be counted.
VOC_BASIS_VOC = "kg VOC"
VOC_BASIS_CARBON = "kg C"
VOC_BASES = (VOC_BASIS_VOC, VOC_BASIS_CARBON)


def fire_units_kt(voc_basis: str = VOC_BASIS_VOC) -> dict[str, str]:
    """Staging-table unit (kilotonnes) per gas of the fire release."""
    units = {gas: f"kt {gas}" for gas in GASES}
    units["BC"] = "kt C"
    units["NMVOC"] = "kt VOC" if voc_basis == VOC_BASIS_VOC else "kt C"
    return units


# Dataset names inside a yearly fire file.
DATASET_LAT = "lat"
DATASET_LON = "lon"
DATASET_CELL_AREA = "ancill/grid_cell_area"
# Total of variable <var> in month MM: emissions/MM/<var>.
TOTAL_PATTERN = r"^emissions/(\d{2})/([^/]+)$"
# Share of variable <var> burnt as fire type <T>: emissions/MM/partitioning/<var>_<T>.
SHARE_PATTERN = r"^emissions/(\d{2})/partitioning/(.+)_([^_]+)$"
# The variable that is split by fire type and carried downstream.
DRY_MATTER = "DM"
# Carbon, both as a variable of the fire files and as a species of the factor table.
CARBON = "C"

# Labels of the fire history release.
VARIABLE_TEMPLATE = "CMIP7 History|Emissions|{gas}|{sector}"
VARIABLE_PREFIX = "CMIP7 History|Emissions|"
MODEL = "History"

# Line of the emission-factor text that names the fire types, and its marker.
FACTOR_HEADER_LINE = 16
FACTOR_HEADER_MARKER = ("#", "SPECIE")

# Geodesy constants for cell areas (metres).
SPHERE_RADIUS = 6371007.181
WGS84_SEMI_MINOR = 6356752.314245
WGS84_E2 = 0.00669437999014
TARGET_RESOLUTION = 0.5
