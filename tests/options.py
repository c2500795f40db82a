"""Jobs configured with the dates their SQL definitions assume, within the sample data's year."""

from datetime import UTC, date, datetime
from functools import partial

from chartloom.jobs import JOBS

MIDYEAR = datetime(2025, 7, 1, tzinfo=UTC)
_JOB_OPTIONS = {
    "artist_catalog_upsert": {"first_load_at": MIDYEAR},
    "chart_week_scan": {"as_of": date(2025, 12, 27)},
    "chart_features_export": {"passes": 2},
    "debut_hit_prediction": {
        "cutoff": date(2025, 8, 1),
        "first_debut": date(2025, 1, 9),
        "last_debut": date(2025, 10, 30),
    },
    "hit_model_backtest": {"first_month": date(2025, 7, 1)},
    "hit_prediction": {"cutoff": date(2025, 9, 1)},
    "named_file_enrichment": {"name_suffix": ".csv", "run_date": date(2026, 1, 12)},
    "next_week_forecast": {"cutoff": date(2025, 9, 1)},
    "track_info_resume": {"first_run_at": MIDYEAR},
}

CONFIGURED_JOBS = {
    name: partial(job, **_JOB_OPTIONS.get(name, {})) for name, job in JOBS.items()
}
