"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """Schema and read options for an input table.

    The ``split`` column identifies a row's source file and ``row_no`` records its line order.
    ``headers`` maps column names to CSV headers that differ by more than case and separators.
    ``free_text`` tables may have line breaks inside CSV fields. ``other_names`` lists alternative
    lowercase CSV file names for a table without splits.
    """

    name: str
    columns: Mapping[str, str]
    key: str
    label: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    free_text: bool = False
    other_names: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """All column names except the key, ``row_no``, ``split`` and the label."""
        return [
            name
            for name in self.columns
            if name not in (self.key, "row_no", "split", self.label)
        ]


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


SUBSCRIBERS = Table(
    "subscribers",
    {
        "user_id": "string",
        "row_no": "bigint",
        **_columns_of_type("string", "split", "region", "tenure"),
        **_columns_of_type(
            "double",
            "montant",
            "frequence_rech",
            "revenue",
            "arpu_segment",
            "frequence",
        ),
        **_columns_of_type(
            "double", "data_volume", "on_net", "orange", "tigo", "zone1", "zone2"
        ),
        "regularity": "int",
        "top_pack": "string",
        "freq_top_pack": "double",
        "churn": "int",
    },
    key="user_id",
    label="churn",
)

SURVEY_RESPONSES = Table(
    "survey_responses",
    {
        "person_id": "string",
        "row_no": "bigint",
        **_columns_of_type("string", "split", "survey_date"),
        "survey_round": "int",
        "status": "string",
        "tenure": "double",
        **_columns_of_type("string", "geography", "province"),
        **_columns_of_type("double", "matric", "degree", "diploma", "schoolquintile"),
        **_columns_of_type(
            "string", "math", "mathlit", "additional_lang", "home_lang", "science"
        ),
        **_columns_of_type("double", "female", "sa_citizen"),
        **_columns_of_type("int", "birthyear", "target"),
    },
    key="person_id",
    label="target",
    headers={"survey_round": "Round"},
)

POLICIES = Table(
    "policies",
    {
        **_columns_of_type(
            "string",
            "id",
            "split",
            "policy_start_date",
            "policy_end_date",
            "first_transaction_date",
        ),
        "gender": "string",
        **_columns_of_type("int", "age", "no_pol"),
        **_columns_of_type(
            "string",
            "car_category",
            "subject_car_colour",
            "lga_name",
            "state_name",
            "product_name",
        ),
        "target": "int",
    },
    key="id",
    label="target",
    headers={"state_name": "State"},
    free_text=True,
)

ASSET_SHARES = ("stv_00", "stv_01", "car_00", "car_01", "lln_00", "lln_01")
WATER_SHARES = tuple(f"pw_{number:02}" for number in range(6))
LANGUAGE_SHARES = tuple(f"lan_{number:02}" for number in (*range(13), 14))
HOUSEHOLD_SHARES = (*ASSET_SHARES, *WATER_SHARES, *LANGUAGE_SHARES)

WARDS = Table(
    "wards",
    {
        "ward": "string",
        "row_no": "bigint",
        **_columns_of_type("string", "split", "adm4_pcode"),
        **_columns_of_type("double", "lat", "lon", *HOUSEHOLD_SHARES, "target"),
    },
    key="ward",
    label="target",
)

RAIN_REPORTS = Table(
    "rain_reports",
    {
        **_columns_of_type("string", "id", "split", "prediction_time"),
        "user_id": "bigint",
        **_columns_of_type(
            "double", "confidence", "predicted_intensity", "forecast_length"
        ),
        **_columns_of_type(
            "string",
            "community",
            "district",
            "indicator",
            "indicator_description",
            "time_observed",
        ),
        "target": "string",
    },
    key="id",
    label="target",
    free_text=True,
)

RAIN_TEMPLATE = Table(
    "rain_template",
    {"id": "string", "row_no": "bigint", "target": "string"},
    key="id",
    other_names=("samplesubmission", "sample_submission"),
)

AIR_MEASUREMENTS = (
    "co_density",
    "no2_density",
    "so2_density",
    "o3_density",
    "aerosol_index",
    "aerosol_height",
    "ch4_ratio",
    "cloud_fraction",
    "o3_cloud_fraction",
    "cloud_top_height",
    "cloud_top_pressure",
    "solar_zenith",
    "sensor_altitude",
)

AIR_READINGS = Table(
    "air_readings",
    {
        **_columns_of_type("string", "id", "split", "site_id"),
        **_columns_of_type("double", "site_latitude", "site_longitude"),
        **_columns_of_type("string", "city", "country", "obs_date"),
        **_columns_of_type("double", *AIR_MEASUREMENTS, "pm2_5"),
    },
    key="id",
    label="pm2_5",
    headers={"obs_date": "date"},
)

TWEETS = Table(
    "tweets",
    {**_columns_of_type("string", "id", "split", "tweet"), "label": "int"},
    key="id",
    label="label",
    headers={"tweet": "Tweets", "label": "Labels"},
    free_text=True,
)

SPEECH_CLIPS = Table(
    "speech_clips",
    {
        **_columns_of_type(
            "string",
            "clip_path",
            "corpus",
            "split",
            "client_id",
            "sentence_id",
            "sentence",
        ),
        **_columns_of_type(
            "string", "sentence_domain", "up_votes", "down_votes", "age", "gender"
        ),
        **_columns_of_type("string", "lang_variant", "locale", "segment", "accent"),
        "audio": "struct<samples: array<float>, sampling_rate: int>",
    },
    key="clip_path",
)

SPEECH_FILES = Table(
    "speech_files",
    {"filename": "string", "audio": "struct<bytes: binary>"},
    key="filename",
)

FRAME_SCORES = Table(
    "frame_scores",
    {"utterance": "string", "scores": "array<array<float>>"},
    key="utterance",
)

VOCAB_TOKENS = Table(
    "vocab_tokens",
    {"token": "string", "vocab": "string", "token_index": "int"},
    key="token",
)

LANGUAGE_MODEL = Table(
    "language_model",
    {
        "ngram": "string",
        "n_words": "int",
        **_columns_of_type("double", "log10_prob", "log10_backoff"),
    },
    "ngram",
)

ACOUSTIC_WEIGHTS = Table(
    "acoustic_weights",
    {
        "unit_name": "string",
        **_columns_of_type("int", "layer_no", "unit_no"),
        "bias": "double",
        "weights": "array<double>",
    },
    key="unit_name",
)

EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>"}, key="vec_id"
)

LABELLED_EMBEDDINGS = Table(
    "embeddings", {**EMBEDDINGS.columns, "label": "int"}, key="vec_id", label="label"
)

ENCODER_WEIGHTS = Table(
    "encoder_weights",
    {**_columns_of_type("int", "matrix_no", "row_no"), "values": "array<float>"},
    "row_no",
)
