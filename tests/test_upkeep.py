"""Runs that bring stored results up to date."""

import datetime as dt

import pytest

from cometlens import jobs


def test_second_rescore_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = jobs.date_rescore_run(spark, root, store_folder=scratch).collect()
    assert sorted(first) == sorted(jobs.date_rescore_run(spark, root, store_folder=scratch).collect())
