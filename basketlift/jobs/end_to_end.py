"""Resumable end-to-end pipeline from raw tables to a submission."""

from __future__ import annotations

import logging
from collections.abc import Callable
from itertools import dropwhile
from typing import NamedTuple

from basketlift.campaign import Campaign
from basketlift.errors import InputError
from basketlift.jobs.features import (
    build_feature_store,
    features_path,
    split_feature_store,
)
from basketlift.jobs.modelling import MODELS, SUBMISSION, train_and_score
from basketlift.jobs.reports import profile_raw_tables
from basketlift.operators.feature_store import SPLITS
from basketlift.sources import files
from basketlift.sources.files import join_path
from basketlift.sources.tables import CAMPAIGN_TABLES

logger = logging.getLogger(__name__)

STAGE_NAMES = ("profile", "features", "split", "model")


class Stage(NamedTuple):
    """A pipeline stage and the output paths it writes for downstream stages."""

    run: Callable[[], object]
    outputs: list[str]


def run_pipeline(
    campaign: Campaign, output_dir: str, stop_after: str | None = None
) -> list[str]:
    """Profile, build features, split, train and score. Return the names of the stages that ran.

    Each completed stage writes a marker file with a fingerprint of the settings and input files. A later run skips
    the stage only if the fingerprint matches, its outputs still exist, and all upstream stages were also skipped.
    """
    if stop_after not in (None, *STAGE_NAMES):
        raise InputError(
            f"there is no stage {stop_after!r}; the stages are {', '.join(STAGE_NAMES)}"
        )
    spark, raw = campaign.spark, campaign.raw
    raw.check_columns(CAMPAIGN_TABLES)
    fingerprint = "\n".join(
        [
            repr(campaign.settings),
            *(
                files.get_fingerprint(spark, raw.path(table))
                for table in CAMPAIGN_TABLES
            ),
        ]
    )
    stages = _stages(campaign, output_dir)
    marker_paths = {
        name: join_path(output_dir, "_finished", name) for name in STAGE_NAMES
    }

    def is_finished(name: str) -> bool:
        paths_exist = all(
            files.exists(spark, path)
            for path in [marker_paths[name], *stages[name].outputs]
        )
        return paths_exist and files.read_text(spark, marker_paths[name]) == fingerprint

    pending_stages = list(dropwhile(is_finished, STAGE_NAMES))
    for name in reversed(pending_stages):
        files.write_text(spark, marker_paths[name], "unfinished")

    requested_stages = (
        STAGE_NAMES[: STAGE_NAMES.index(stop_after) + 1] if stop_after else STAGE_NAMES
    )
    stages_to_run = [name for name in pending_stages if name in requested_stages]
    for name in stages_to_run:
        logger.info("running stage %s", name)
        stages[name].run()
        files.write_text(spark, marker_paths[name], fingerprint)
    return stages_to_run


def _stages(campaign: Campaign, output_dir: str) -> dict[str, Stage]:
    spark = campaign.spark
    settings = campaign.settings
    return {
        "profile": Stage(
            lambda: profile_raw_tables(campaign, output_dir),
            [
                join_path(output_dir, "table_profiles"),
                join_path(output_dir, "data_dictionary"),
            ],
        ),
        "features": Stage(
            lambda: build_feature_store(campaign, output_dir),
            [features_path(output_dir)],
        ),
        "split": Stage(
            lambda: split_feature_store(spark, output_dir, settings),
            [features_path(output_dir, split) for split in SPLITS],
        ),
        "model": Stage(
            lambda: train_and_score(spark, output_dir, output_dir, settings),
            [join_path(output_dir, MODELS), join_path(output_dir, SUBMISSION)],
        ),
    }
