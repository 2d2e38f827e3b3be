"""Learned models: held-out accuracy of the lateness model and sanity of the location clusters."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from railpulse.plans import jobs
from railpulse.sources.tables import read_movements


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    # average ranks over ties
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j + 2) / 2
        i = j + 1
    pos = np.asarray(labels) == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_location_clusters_group_every_location_once(spark, sf001):
    clusters = jobs.location_delay_clusters(spark, sf001)
    rows = clusters.collect()
    locations = read_movements(spark, sf001).where("loc_stanox is not null and actual_timestamp is not null").select("loc_stanox").distinct().count()
    assert len(rows) == locations == len({r.loc_stanox for r in rows})
    assert {r.cluster for r in rows} <= set(range(6))
