"""Small input tables of edge-case rows. All IDs, prices and dates are synthetic test data."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.functions.dates import month_range
from pricewright.operators.indicators import STAT_INDICATORS, WEATHER_INDICATORS
from pricewright.sources import schemas

Rows = list[dict]

NAN, INF = math.nan, math.inf
SCHEMAS = {
    "price_history": schemas.BARS,
    "price_quotes": schemas.QUOTES,
    "bar_deliveries": schemas.DELIVERIES,
    "stat_indicators": {
        "dt": "date",
        **dict.fromkeys(("stat021", *STAT_INDICATORS), "double"),
    },
    "weather_indicators": {"dt": "date", **dict.fromkeys(WEATHER_INDICATORS, "double")},
    "holiday_calendar": {**schemas.HOLIDAYS, "holiday_name": "string"},
    "series_spec": schemas.SERIES_SPEC,
    "horizon_spec": schemas.HORIZON_SPEC,
    "stored_models": schemas.MODELS,
    "forecast_archive": schemas.FORECASTS,
}

# IDs that expose bugs in CSV escaping, string comparison and path handling.
QUOTED = 'a,"b"\\'
PADDED = " padded "
BROKEN = "line\nbreak"
CRLF = "cr\r\nlf\r"
UNCONFIGURED_GRAIN_IDS = ("#hash", "", "STEADY", "햇감자", CRLF, "\ttab")


def bar(grain_id: str | None, dt: date | None, mean: float | None, **overrides) -> dict:
    """Build a consistent bar of four prices around ``mean``, with optional column overrides."""
    price = 0.0 if mean is None else mean
    values = {"v_open": price, "v_close": price, "v_sum": 4 * price, "v_mean": mean}
    stats = {"v_low": price - 1, "v_high": price + 1, "v_std": 1.0, "v_count": 4}
    return {
        "grain_id": grain_id,
        "dt": dt,
        "source_freq": "weekly",
        **values,
        **stats,
        **overrides,
    }


def make_series_spec(grain_id: str, learner: str = "forest", **overrides) -> dict:
    """Build a ``series_spec`` row with all flags disabled and optional column overrides."""
    flags = dict.fromkeys(("fix_single_std", "bar_lags", "holidays", "weekends"), False)
    names = {"grain_id": grain_id, "product": f"{grain_id} product", "learner": learner}
    grid = {"grid_trees": [4, 2], "grid_depths": [1, 3]}
    return {**names, "scaler": "standard", **flags, **grid, **overrides}


def model(
    grain_id: str,
    horizon: int,
    lags: list | None = None,
    window: int | None = 4,
    **overrides,
):
    """Build a ``horizon_spec`` row for a small model, with optional column overrides."""
    lags = [horizon, horizon + 1] if lags is None else lags
    tree_params = {"n_estimators": 5, "max_depth": 3}
    feature_params = {"lags": lags, "window_rows": window}
    return {
        "grain_id": grain_id,
        "horizon": horizon,
        **feature_params,
        **tree_params,
        **overrides,
    }


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write each input table as Parquet, empty if not in ``tables``. Requires a Spark session."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, Rows]:
    rng = random.Random(7)
    prices = _make_prices(rng)
    grain_ids = sorted({row["grain_id"] for row in prices} - {None})
    tables = {
        "price_history": prices,
        "price_quotes": _add_duplicates(rng, _make_quotes(rng, grain_ids)),
        "bar_deliveries": _add_duplicates(rng, _make_deliveries(rng, prices)),
        "stat_indicators": _make_indicators(
            rng, ("stat021", *STAT_INDICATORS), "1999-01-01"
        ),
        "weather_indicators": _make_indicators(rng, WEATHER_INDICATORS, "2000-07-01"),
        "holiday_calendar": _add_duplicates(rng, _make_holidays(rng)),
        "series_spec": _SERIES_SPECS,
        "horizon_spec": _HORIZON_SPECS,
        "stored_models": _make_stored_models(rng),
        "forecast_archive": _add_duplicates(
            rng, _make_forecast_archive(rng, grain_ids)
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


_SERIES_SPECS = [
    make_series_spec(
        "steady", "boosted", holidays=True, weekends=True, grid_rates=[0.5, 0.1]
    ),
    make_series_spec(
        "noisy",
        "boosted",
        bar_lags=True,
        fix_single_std=True,
        grid_subsamples=[0.7, 1.0],
    ),
    make_series_spec(
        "winter",
        bar_lags=True,
        scaler="Standard",
        onehot_months=[12, None, 1, 12],
        anchor_month=11,
        anchor_value=90.5,
    ),
    make_series_spec(
        QUOTED, product=' séché, "graded"\r\n/1 ', bar_lags=True, anchor_month=3
    ),
    make_series_spec(
        PADDED,
        "boosted",
        scaler="mm",
        onehot_months=[],
        anchor_month=1,
        anchor_value=-5.0,
    ),
    make_series_spec(BROKEN, product=""),
    make_series_spec("flat"),
    make_series_spec("ancient", "boosted"),
    make_series_spec("brief", "boosted"),
    make_series_spec("no bars"),
    make_series_spec("no horizons", bar_lags=True),
]
_HORIZON_SPECS = [
    model("steady", 1, [1], None, learning_rate=0.5, subsample=0.8),
    model("steady", 2, [5, 2, 3, 2], 5),
    model("steady", 4, [4, 12], 2, n_estimators=11),
    model("steady", 7),
    model("noisy", 1, [1], 3, subsample=0.5),
    model("noisy", 3),
    model("noisy", 2, []),
    model("noisy", 4, [4, None]),
    model("noisy", 5, [5], 1),
    model("noisy", 6, [6, 5]),
    *(model("winter", horizon, max_depth=22) for horizon in (1, 2, 5)),
    model(QUOTED, 2),
    model(QUOTED, 3, [3], None),
    model(PADDED, 1, [3, 1]),
    model(PADDED, 2),
    model(BROKEN, 1),
    model(BROKEN, 2, [2, 90]),
    model("flat", 1),
    model("flat", 2, [2, 2**31 - 1]),
    model("ancient", 1, [1, 1]),
    model("ancient", 2),
    model("brief", 1, subsample=0.01),
    model("brief", 2),
    model("no bars", 1),
    model("STEADY", 1),
]


def _make_prices(rng: random.Random) -> Rows:
    def make_seasonal_bars(
        grain_id: str, start: str, end: str, level: float = 100.0
    ) -> Rows:
        return [
            bar(
                grain_id,
                dt,
                round(level * (1 + 0.2 * math.sin(dt.month / 2)) + rng.gauss(0, 2), 2),
            )
            for dt in month_range(start, end)
        ]

    rows = [
        *make_seasonal_bars("steady", "2019-01-01", "2025-06-01"),
        *(
            row
            for _ in range(6)
            for row in make_seasonal_bars("noisy", "2020-01-01", "2025-06-01", 2e6)
        ),
        *(
            row
            for row in make_seasonal_bars("winter", "2016-12-01", "2025-05-01")
            if row["dt"].month % 12 < 6
        ),
        bar("winter", date(2020, 11, 1), 95.0),
        *make_seasonal_bars(QUOTED, "2021-01-01", "2024-10-01"),
        bar(QUOTED, date(2024, 11, 1), 99.0, v_std=NAN),
        *make_seasonal_bars(PADDED, "2021-03-01", "2024-06-01", -50.0),
        bar(PADDED, date(2024, 7, 31), -48.5),
        *make_seasonal_bars(BROKEN, "2020-01-01", "2022-11-01"),
        *(bar("flat", dt, 0.1) for dt in month_range("2021-01-01", "2025-06-01")),
        *make_seasonal_bars("ancient", "1998-01-01", "2002-01-01"),
        *make_seasonal_bars("brief", "2024-01-01", "2024-11-01"),
        *make_seasonal_bars("no horizons", "2019-06-01", "2025-01-01"),
        *(
            row
            for grain_id in UNCONFIGURED_GRAIN_IDS
            for row in make_seasonal_bars(grain_id, "2021-01-01", "2025-03-01")
        ),
    ]
    anomalies = (
        {"v_mean": None},
        {"v_mean": NAN},
        {"v_mean": 0.0},
        {"v_high": INF, "v_sum": -INF},
        {"v_std": None, "v_count": 1},
        {"v_std": 3.0, "v_count": 1},
        {"v_count": None, "source_freq": None},
        {"v_low": 1e9},
        {"source_freq": "Weekly "},
        {"v_open": -0.0},
    )
    eligible_rows = [row for row in rows if row["grain_id"] not in ("flat", "brief")]
    for anomaly in anomalies * 2:
        rng.choice(eligible_rows).update(anomaly)
        rows.append(rng.choice(eligible_rows) | anomaly)
    return _add_duplicates(
        rng, [*rows, bar(None, date(2024, 1, 1), 1.0), bar("steady", None, 1.0)]
    )


def _make_quotes(rng: random.Random, grain_ids: list[str]) -> Rows:
    def make_quote(
        observed_at: datetime | None, received_at: datetime, **overrides
    ) -> dict:
        return {
            "grain_id": rng.choice([*grain_ids, "new", None, *["steady"] * 8]),
            "market_id": rng.choice([None, *range(40)]),
            "source_freq": rng.choice(["daily", "weekly", None]),
            "observed_at": observed_at,
            "received_at": received_at,
            "price": rng.choice(
                [None, NAN, INF, 0.0, -3.5, *[round(rng.gauss(100, 9), 2)] * 30]
            ),
            "remark": rng.choice([None, "two\nlines é"]),
        } | overrides

    timestamps = [
        datetime(2025, 6, 1) + timedelta(days=rng.randrange(214)) for _ in range(900)
    ]
    rows = [
        make_quote(ts, ts + timedelta(hours=rng.expovariate(1 / 90)))
        for ts in timestamps
    ]
    cutoff = datetime(2025, 11, 6)
    valid_fields = {"grain_id": "edge", "price": 0.1}
    rows += [
        *(
            make_quote(
                datetime(2025, 10, 31, 23, 59),
                cutoff - timedelta(microseconds=1),
                **valid_fields,
            ),
        )
        * 3,
        make_quote(datetime(2025, 10, 1), cutoff, **valid_fields),
        make_quote(datetime(2025, 11, 2, 1, 30), datetime(2025, 6, 2), **valid_fields),
        make_quote(datetime(2026, 1, 2), datetime(2026, 1, 3), **valid_fields),
        make_quote(datetime(2026, 2, 2), datetime(2026, 2, 3), **valid_fields),
        make_quote(datetime(1, 1, 1), datetime(2025, 6, 2), grain_id="new", price=1.0),
        make_quote(None, datetime(2026, 2, 6), grain_id=None, price=None),
    ]
    return [
        row | {"quote_id": n}
        for row, n in zip(rows, rng.sample(range(-9, 999), len(rows)))
    ]


def _make_deliveries(rng: random.Random, prices: Rows) -> Rows:
    # The templates in the second tuple are intentionally malformed.
    date_templates = ("{}-01", "{}-01", " {}-17  ", "{}-28 23:59:59") * 6 + (
        *(
            "{}-32",
            "{}-1",
            "{}-01 24:00:00",
            "{}-01T00:00:00",
            "{}-01  00:00:00",
            "{}-01 tbc",
        ),
        *("{}-01\n", "\t{}-01", "2025-02-30", "0000-01-01", "２０２５-01-01", "", None),
    )
    months = ("2024-09", "2024-11", "2025-06", "2025-07", "2025-08", "2025-09")
    grain_ids = ("steady", "noisy", "winter", "brief", CRLF, "new", None)
    rows = [
        bar(
            rng.choice(grain_ids),
            template and template.format(rng.choice(months)),
            rng.randrange(80, 120),
        )
        | rng.choice([{"v_mean": NAN}, {"v_mean": None}, {"v_std": INF}, *[{}] * 9])
        for template in date_templates * 3
    ]
    unchanged = next(row for row in prices if row["grain_id"] == "flat")
    rows += [unchanged | {"dt": str(unchanged["dt"])}, bar("new", "0001-01-01", 1.0)]
    delivery_times = [
        datetime(2025, month, day) for month in (7, 8, 9, 10) for day in (1, 15)
    ]
    delivery_ids = rng.sample(range(999), len(rows))
    return [
        row | {"delivery_id": n, "delivered_at": rng.choice(delivery_times)}
        for row, n in zip(rows, delivery_ids)
    ]


def _make_indicators(rng: random.Random, names: Iterable[str], start: str) -> Rows:
    def make_value(name: str, dt: date) -> float | None:
        if name == "stat077":
            return 7.7
        if (
            name == "stat110"
            and dt < date(2024, 7, 1)
            or name == "stat056"
            and dt.month % 3
        ):
            return None
        level = 1e9 if name == "stat030" else 10.0
        return rng.choice(
            [None, NAN, -INF, *[round(level + rng.gauss(dt.month, 3), 1)] * 150]
        )

    dates = [dt for dt in month_range(start, "2025-07-01") if rng.random() > 0.02]
    return [
        {"dt": dt, **{n: make_value(n, dt) for n in names}}
        for dt in [*dates, date(2023, 5, 15)]
    ]


def _make_holidays(rng: random.Random) -> Rows:
    days = [date(2016, 1, 31) + timedelta(days=rng.randrange(3600)) for _ in range(150)]
    return [
        {"holiday_date": day, "holiday_name": rng.choice(["feast", None])}
        for day in days
    ]


def _make_stored_models(rng: random.Random) -> Rows:
    def make_tree(
        tree_no: int, features: list[str], node_no: int = 0, depth: int = 0
    ) -> Rows:
        node = {"tree_no": tree_no, "node_no": node_no}
        if not features or depth == 5 or rng.random() < 0.12 * (depth + 1):
            return [
                node | {"leaf_value": rng.gauss(20, 30), "cover": rng.randint(1, 9)}
            ]
        left, right = (
            make_tree(tree_no, features, 3 * node_no + n, depth + 1) for n in (2, 1)
        )
        split = {"feature": rng.choice(features), "threshold": rng.gauss(0, 0.7)}
        children = {"left_no": left[0]["node_no"], "right_no": right[0]["node_no"]}
        metadata = {
            "missing_left": rng.random() < 0.5,
            "cover": left[0]["cover"] + right[0]["cover"],
        }
        return [node | split | children | metadata, *left, *right]

    def make_stored_model(
        grain_id: str, horizon: int, features: list[str] | None = None
    ) -> dict:
        if features is None:
            features = [
                f"v_prev_{horizon}",
                "stat022",
                "stat056",
                "temp_mean",
                "rainfall",
            ]
        nodes = [
            node for tree_no in (9, 0, -2) for node in make_tree(tree_no, features[:4])
        ]
        return {
            "grain_id": grain_id,
            "horizon": horizon,
            "learner": rng.choice(["forest", "boosted"]),
            "trained_for": rng.choice(
                [date(2024, 5, 1), date(2024, 6, 1), date(2025, 2, 1)]
            ),
            "base_value": 50.0,
            "scaler": [
                {
                    "feature": name,
                    "center": 100.0 if "prev" in name else 16.0,
                    "spread": 6.0,
                }
                for name in rng.sample(features, len(features))
            ],
            "nodes": rng.sample(nodes, len(nodes)),
        }

    feature_overrides = {("steady", 7): ["retired"], ("flat", 1): [], ("gone", 1): None}
    features_by_model = dict.fromkeys(
        (row["grain_id"], row["horizon"]) for row in _HORIZON_SPECS
    )
    del features_by_model["winter", 2], features_by_model["brief", 2]
    return [
        make_stored_model(*key, features)
        for key, features in (features_by_model | feature_overrides).items()
    ]


def _make_forecast_archive(rng: random.Random, grain_ids: list[str]) -> Rows:
    def make_forecast(snapshot: date, grain_id: str, h: int) -> dict:
        pred = (
            0.1
            if grain_id == "flat"
            else rng.choice([0.0, 12345678.5, *range(85, 115)]) + 0.0
        )
        margin = rng.choice([0.0, 4.25, 20.0, 150.0])
        bounds = {
            "pred_min": round(max(pred - margin, 0.0), 2),
            "pred_max": round(pred + margin, 2),
        }
        return {
            "snapshot_dt": snapshot,
            "grain_id": grain_id,
            "h": h,
            "pred": pred,
            **bounds,
        }

    return [
        make_forecast(snapshot, grain_id, h)
        for snapshot in month_range("2024-01-01", "2024-11-01")
        for grain_id in grain_ids
        for h in range(3)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 20)
