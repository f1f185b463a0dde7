"""Every job that has reference SQL returns exactly the SQL's rows."""

import os

import pytest

from compare import diff
from idgraph.plans import (changes, crosswalk, incremental, landed, links, memberships, quality,
                           reviewed, reviews, rules, sampling)
from idgraph.streaming import changes as stream_changes
from idgraph.streaming import members as stream_members
from idgraph.plans.reference_sql import available, reference_sql

MODULES = [rules, landed, memberships, links, sampling, quality, changes, reviews, crosswalk,
           incremental, reviewed, stream_changes, stream_members]


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert diff(job(name)(spark, data_dir), data_dir, reference_sql(name)) is None
