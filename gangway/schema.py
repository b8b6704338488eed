"""Column names and declared schemas of the passenger tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ROW_ID = "row_id"

SERVICES = ("room_service", "food_court", "shopping_mall", "spa", "vr_deck")
MEASURES = ("age", *SERVICES)
CATEGORIES = ("home_planet", "cryo_sleep", "cabin", "destination", "vip", "full_name")

# Soft-voting weight of each of the five ensemble members.
VOTE_WEIGHTS = {
    "random_forest": 0.75,
    "boost_leaf_limited": 0.90,
    "boost_weighted": 0.85,
    "boost_histogram": 0.95,
    "boost_classic": 0.80,
}

# Maps each column name to its CSV header name.
CSV_NAMES = {
    "passenger_id": "PassengerId",
    "home_planet": "HomePlanet",
    "cryo_sleep": "CryoSleep",
    "cabin": "Cabin",
    "destination": "Destination",
    "age": "Age",
    "vip": "VIP",
    "room_service": "RoomService",
    "food_court": "FoodCourt",
    "shopping_mall": "ShoppingMall",
    "spa": "Spa",
    "vr_deck": "VRDeck",
    "full_name": "Name",
    "transported": "Transported",
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTE_TYPES = {
    "home_planet": StringType(),
    "cryo_sleep": BooleanType(),
    "cabin": StringType(),
    "destination": StringType(),
    "age": DoubleType(),
    "vip": BooleanType(),
    **dict.fromkeys(SERVICES, DoubleType()),
    "full_name": StringType(),
}
ATTRIBUTES = tuple(_ATTRIBUTE_TYPES)

_PASSENGER_TYPES = {"passenger_id": StringType(), **_ATTRIBUTE_TYPES}

MANIFEST_SCHEMA = build_schema(**_PASSENGER_TYPES, transported=BooleanType())

TABLE_SCHEMAS = {
    "train_passengers": build_schema(
        row_id=LongType(), **_PASSENGER_TYPES, transported=BooleanType()
    ),
    "test_passengers": build_schema(row_id=LongType(), **_PASSENGER_TYPES),
    "manifest_lines": build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "passenger_files": build_schema(
        file_id=LongType(), file_name=StringType(), content=StringType()
    ),
    "passenger_feed": build_schema(
        message_id=LongType(),
        sent_at=TimestampType(),
        received_at=TimestampType(),
        **_PASSENGER_TYPES,
    ),
    "passenger_patches": build_schema(
        patch_id=LongType(),
        row_id=LongType(),
        patched_at=TimestampType(),
        **_ATTRIBUTE_TYPES,
    ),
    "member_scores": build_schema(
        row_id=LongType(), **{f"p_{member}": DoubleType() for member in VOTE_WEIGHTS}
    ),
    "tuning_trials": build_schema(
        trial_id=LongType(),
        study_id=LongType(),
        model_name=StringType(),
        trial_no=IntegerType(),
        params=StringType(),
    ),
    "trial_predictions": build_schema(
        trial_id=LongType(),
        row_id=LongType(),
        fold=IntegerType(),
        prediction=IntegerType(),
    ),
}
