"""Attendance, repeated enrolments and connected components, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from quarry.operators.components import components

FACES = "url string, face_idx int, embedding array<float>"
PHOTOS = "probe_id long, group_key string, url string, submitted_at timestamp"
PEOPLE = "group_key string, person_pos int, name string"
TEMPLATES = "group_key string, person_pos int, template array<double>"
NOON = dt.datetime(2026, 3, 2, 12)


def cosine(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    length = np.sqrt(a @ a) * np.sqrt(b @ b)
    return a @ b / length if length else -1.0


def roots(links):
    """Smallest reachable node of every linked (group, node)."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for group, a, b in links:
        if a != b:
            low, high = sorted((root((group, a)), root((group, b))))
            parent[high] = low
    return {x: root(x)[1] for x in list(parent)}


def test_components_follow_long_chains_within_groups(spark):
    rng = np.random.default_rng(3)
    chain = [("long", int(a), int(b)) for a, b in itertools.pairwise(rng.permutation(60))]
    sparse = [("sparse", int(a), int(b)) for a, b in rng.integers(0, 40, (25, 2))]
    links = chain + sparse + sparse[:3] + [("star", 7, x) for x in range(20)]
    got = components(spark.createDataFrame(links, "group_key string, a int, b int")).collect()
    assert {(r["group_key"], r["node"]): r["root"] for r in got} == roots(links)
    assert len(got) == len(roots(links))


def test_components_of_nothing(spark):
    assert components(spark.createDataFrame([], "group_key string, a int, b int")).count() == 0


def crowd(seed, people, dims=64):
    return np.random.default_rng(seed).standard_normal((people, dims))
