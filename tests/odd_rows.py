"""Edge-case rows for every table. All values, including the corrupted text, are synthetic test data."""

import io
import wave
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded\t",
    '"',
    '""',
    'say "hi", twice',
    "ends in a backslash\\",
    'backslash before a quote\\"',
    "two\nlines",
    "carriage\rreturn",
    "windows\r\nline",
    "\n",
    "# not a comment",
    "NA",
    " NA",
    "null",
    "no-break\u00a0space and\u2028separator\u0085",
    "â€˜MOJIBAKE Â€˜",
    "\uffee sorts before",
    "😀 sorts after",
    "Ünïcode_ß 42 x",
]

EDGE_CASE_TIMESTAMPS = [
    "2024-02-29",
    "2023-02-29",
    "2023-1-5",
    " 2023-01-05",
    "2023-01-05\n",
    "2023-01-05T10:00:00",
    "2023-12-31 24:00:00",
    "2023-06-30 23:59:60",
    "2024-03-31 02:30:00",
    "2024-12-30 23:59:59",
    "31/03/2024 02:30",
    "05/06/2024 07:08",
    "5/6/2024 07:08",
    "２０２３-01-05",
]


def wav_bytes(frames: np.ndarray, sample_rate: int, width: int = 2) -> bytes:
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((frames.shape[1], width, sample_rate, 0, "NONE", ""))
        writer.writeframes(frames.astype("<i2" if width == 2 else "u1").tobytes())
    return buffer.getvalue()


def make_frame_scores(
    token_ids: list[int], width: int = 32, peak: float = 9.0
) -> list[list[float]]:
    return [
        [peak if index == token_id else 0.0 for index in range(width)]
        for token_id in token_ids
    ]


EDGE_CASE_ROWS = {
    "subscribers": [
        {},
        {
            "top_pack": "99999999999999999999GB 99999999999999999999F",
            "tenure": "D 3-6",
            "regularity": 1,
        },
        {
            "top_pack": "9223372036854775807F=9223372036854775807F",
            "tenure": "K 0",
            "regularity": 2,
        },
        {
            "top_pack": "1F 2F 3F 4F all-net 1.5GB 007MB 3D",
            "tenure": "😀 1 2 3",
            "regularity": -1,
        },
        {
            "montant": 0.0,
            "zone1": 1.0,
            "zone2": -1.0,
            "orange": 2.0,
            "tigo": -2.0,
            "regularity": -5,
        },
        {
            "montant": 5.0,
            "zone1": 1.0,
            "zone2": -1.0,
            "revenue": -0.0,
            "frequence": 0.0,
            "churn": 1,
        },
        *(
            {"region": text, "top_pack": text, "tenure": text, "churn": 0}
            for text in EDGE_CASE_TEXTS
        ),
        {"region": "ALL", "regularity": 2_000_000_000, "churn": 1},
        {"split": "test", "region": "only in test", "montant": 1e9},
        {"split": "test"},
    ],
    "survey_responses": [
        {},
        {
            "math": "5-",
            "mathlit": "-",
            "additional_lang": "1-2-3",
            "science": "50\n",
            "tenure": -0.0,
        },
        {
            "math": "٥٠",
            "mathlit": " - 7 %",
            "additional_lang": "%",
            "science": "1 0 0",
            "status": "0",
        },
        {
            "matric": 1.9,
            "degree": -1.5,
            "survey_round": 0,
            "schoolquintile": 2.5,
            "province": "alone",
        },
        *(
            {"survey_date": text, "birthyear": 2006, "tenure": 10.5}
            for text in EDGE_CASE_TIMESTAMPS
        ),
        *(
            {"status": text, "province": text, "split": "test", "tenure": 1e6}
            for text in EDGE_CASE_TEXTS
        ),
    ],
    "policies": [
        {},
        {"id": "NA", "age": -6100, "no_pol": 2_000_000_000},
        {"id": "#first", "age": -6099, "no_pol": 0},
        *({"age": age, "no_pol": 3} for age in (1, 2, 17, 18, 35, 36, 55, 56, 59, 60)),
        *(
            {"policy_start_date": text, "policy_end_date": "2024-04-03 14:30:00"}
            for text in EDGE_CASE_TIMESTAMPS
        ),
        {"policy_start_date": "2022-01-01", "policy_end_date": "2022-01-11 12:00:00"},
        {"policy_start_date": "2022-01-18 12:00:00", "policy_end_date": "2022-01-01"},
        {"split": "test", "first_transaction_date": "2031-03-07"},
        *(
            {"gender": text, "product_name": text, "split": "test"}
            for text in EDGE_CASE_TEXTS
        ),
    ],
    "wards": [
        {"ward": "a:b:c", "lat": 0.6, "lon": -0.1},
        {"ward": ":", "lat": -80.0, "lon": -170.0, "target": 1.0},
        {"ward": "due north of the corner", "lat": 10.0, "lon": -170.0},
        {"ward": "", "lon": 179.0},
        {"ward": "x: only in test", "split": "test", "lat": 89.0, "lon": 0.0},
    ],
    "rain_reports": [
        {},
        *(
            {"prediction_time": text, "predicted_intensity": 1.0, "target": "NORAIN"}
            for text in EDGE_CASE_TIMESTAMPS
        ),
        *(
            {
                "district": text,
                "indicator": text,
                "indicator_description": text,
                "target": "HEAVYRAIN",
            }
            for text in EDGE_CASE_TEXTS
        ),
        {"district": "ALL", "predicted_intensity": -0.0, "target": "NORAIN"},
        *[
            {
                "id": "sent often",
                "split": "test",
                "community": "only in test",
                "confidence": 0.3,
            }
        ]
        * 200,
    ],
    "rain_template": [{"id": "sent often"}, {"id": "NA"}, {"id": 'comma, "quote"'}],
    "air_readings": [
        {},
        {
            "co_density": float("nan"),
            "no2_density": float("inf"),
            "solar_zenith": float("-inf"),
            "city": "lagos",
        },
        {"cloud_fraction": 0.0, "o3_cloud_fraction": -0.0},
        {"cloud_fraction": float("nan"), "sensor_altitude": float("nan")},
        {
            "split": "test",
            "cloud_fraction": 1.0,
            "o3_cloud_fraction": 2.0,
            "sensor_altitude": 3.0,
        },
        *({"obs_date": text} for text in EDGE_CASE_TIMESTAMPS),
    ],
    "tweets": [
        {},
        *({"tweet": text, "label": -7} for text in EDGE_CASE_TEXTS),
        *({"tweet": text, "split": "test"} for text in EDGE_CASE_TEXTS),
        *(
            {"tweet": "mande " * n_words, "label": 1}
            for n_words in (274, 275, 276, 900)
        ),
        *[{"id": "sent often", "tweet": "The THE mande mande", "label": 0}] * 100,
    ],
    "speech_clips": [
        {"corpus": "books"},
        *(
            {
                "clip_path": f"odd clip {i}",
                "corpus": "books",
                "split": "validation",
                "sentence": text,
                "audio": {"samples": [0.25] * (i + 1), "sampling_rate": 16_000},
            }
            for i, text in enumerate(["a|i", "?!", "ai", "aa", *EDGE_CASE_TEXTS])
        ),
        {
            "corpus": "crowd",
            "sentence": "a",
            "audio": {"samples": [], "sampling_rate": 16_000},
        },
        {
            "corpus": "crowd",
            "sentence": "a",
            "audio": {"samples": [0.5], "sampling_rate": -1},
        },
        {"corpus": "crowd", "audio": {"samples": [0.5], "sampling_rate": 44_100}},
    ],
    "speech_files": [
        {},
        {
            "filename": "odd file 0",
            "audio": {"bytes": wav_bytes(np.ones((3, 2)), 22_050)},
        },
        {
            "filename": "odd file 1",
            "audio": {"bytes": wav_bytes(np.ones((1, 1)), 48_000)},
        },
        {
            "filename": "odd file 2",
            "audio": {"bytes": wav_bytes(np.ones((4, 1)), 8_000, width=1)},
        },
        {
            "filename": "odd file 3",
            "audio": {"bytes": wav_bytes(np.ones((4, 1)), 8_000)},
        },
    ],
    "frame_scores": [
        {"utterance": "odd clip 0", "scores": make_frame_scores([4, 5, 4, 0, 4, 6, 4])},
        {"utterance": "odd clip 1", "scores": make_frame_scores([1, 3, 2], peak=3e38)},
        {"utterance": "odd clip 2", "scores": []},
        {
            "utterance": "odd clip 3",
            "scores": make_frame_scores([5, 5, 0, 5])
            + make_frame_scores([9], peak=0.0),
        },
        {
            "utterance": "odd file 0",
            "scores": make_frame_scores([4, 3, 4, 0, 4, 29, 5, 4]),
        },
        {"utterance": "odd file 1", "scores": []},
        {"utterance": "odd file 2", "scores": make_frame_scores([5])},
        {"utterance": "odd file 3"},
    ],
    "embeddings": [
        {"vec_id": -1},
        {"vec_id": -2, "embedding": [1.0] * 63},
        {"vec_id": -3, "embedding": [None] + [1.0] * 63},
        {"vec_id": -4, "embedding": [float("inf")] + [1.0] * 63},
        {"vec_id": -5, "embedding": [3e38] + [1.0] * 63},
        {"vec_id": -6, "embedding": [0.0] * 64},
    ],
    "vocab_tokens": [],
    "language_model": [],
    "acoustic_weights": [],
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables with ``EDGE_CASE_ROWS`` added. Unspecified columns without a default are null."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        key = table.column_names[0]
        records = [
            {key: f"odd {n}", "split": "train", "row_no": 10**15 + 7 * n} | row
            for n, row in enumerate(rows)
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(
            combined.take(np.random.default_rng(0).permutation(len(combined))),
            target / f"{name}.parquet",
        )
