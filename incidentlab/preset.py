"""Settings of the incident preset: schema, city box and model parameters."""

# The 22 columns every delivered incident export must carry, in export order.
RAW_COLUMNS = [
    "id", "case_number", "date", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward",
    "community_area", "fbi_code", "x_coordinate", "y_coordinate", "year",
    "updated_on", "latitude", "longitude", "location",
]

RAW_TYPES = {
    "id": "bigint", "case_number": "string", "date": "string", "block": "string",
    "iucr": "string", "primary_type": "string", "description": "string",
    "location_description": "string", "arrest": "string", "domestic": "string",
    "beat": "int", "district": "int", "ward": "int", "community_area": "int",
    "fbi_code": "string", "x_coordinate": "bigint", "y_coordinate": "bigint",
    "year": "int", "updated_on": "string", "latitude": "double",
    "longitude": "double", "location": "string",
}

# Inclusive city bounding box in degrees.
LAT_MIN, LAT_MAX = 41.6, 42.0
LON_MIN, LON_MAX = -87.9, -87.5

SEED = 42
MIN_ROWS = 10000
RECENT_N = 50000
RECENT_N_FULL = 500000

GEO_K = 8
GEO_K_RANGE = (2, 15)
GEO_K_RANGE_FAST = (2, 5)
TEMPORAL_K = 4
TEMPORAL_K_RANGE = (2, 8)
TEMPORAL_K_RANGE_FAST = (2, 4)
DBSCAN_EPS = 0.008
DBSCAN_MIN_SAMPLES = 100
WARD_K = 8
PCA_COMPONENTS = 3
PCA_TARGET = 0.70

DRIFT_P = 0.05
DRIFT_MIN_VALUES = 10
RATE_SHIFT = 0.05

DEPLOYED_VERSION = "m3"

SEASON_ORDER = ["Spring", "Summer", "Fall", "Winter"]

# Severity bands: right-closed score intervals and their labels.
BANDS = [(0, 3, "Low (1-3)"), (3, 6, "Medium (4-6)"), (6, 10, "High (7-10)")]
DEFAULT_SEVERITY = 2

# Columns that must be present and filled in a cleaned incident table.
CRITICAL_COLUMNS = ["case_number", "date", "primary_type", "latitude", "longitude",
                    "beat", "district", "arrest", "domestic", "hour", "weekday",
                    "month", "season"]

# Engineered feature sets.
FEATURE_COLUMNS = ["hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin",
                   "month_cos", "lat_norm", "lon_norm", "severity_score"]
TEMPORAL_VECTOR = ["hour_sin", "hour_cos", "day_sin", "day_cos", "month_sin",
                   "month_cos", "weekend"]
PCA_FEATURES = ["lat_norm", "lon_norm", "hour_sin", "hour_cos", "day_sin", "day_cos",
                "month_sin", "month_cos", "weekend", "severity_score",
                "primary_type_code", "location_desc_code", "arrest", "domestic"]

# Upper edges, in seconds, of the request-latency histogram.
LATENCY_BUCKETS = [0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5]
