"""Names and order of the survey features and the label.

The model, the scaler and every message payload use the same ordered list
of 54 features; positions in feature vectors refer to this order.
"""

from __future__ import annotations

# Ten quantitative features, in table order.
QUANTITATIVE = [
    "elevation",
    "aspect",
    "slope",
    "hdist_hydrology",
    "vdist_hydrology",
    "hdist_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "hdist_fire_points",
]

# One-hot area and soil flags follow the quantitative features.
WILDERNESS = [f"wilderness_{i}" for i in range(1, 5)]
SOIL = [f"soil_{i}" for i in range(1, 41)]

FEATURES = QUANTITATIVE + WILDERNESS + SOIL
N_FEATURES = len(FEATURES)

ID = "sample_id"
LABEL = "cover_type"

# Columns of the labelled table in table order.
TABLE_COLUMNS = [ID] + FEATURES + [LABEL]

# A leftover index column written by a CSV export of a data frame.
INDEX_COLUMNS = ("Unnamed: 0", "_c0", "")
