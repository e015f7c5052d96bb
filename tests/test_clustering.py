"""Laws of the skill clustering jobs, checked with NumPy on the sf0.01 tables."""

import numpy as np
import pytest

from laborlens.plans import jobs


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    rows = jobs.standardize_profiles(spark, sf001).collect()
    skills = sorted({r["skill"] for r in rows})
    idx = {s: i for i, s in enumerate(skills)}
    x = np.zeros((len(skills), len(skills)))
    for r in rows:
        x[idx[r["skill"]], idx[r["feature"]]] = r["z"]
    return skills, x


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    return float(np.mean(out))


def test_standardized_columns(matrix):
    _, x = matrix
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    var = x.var(axis=0)
    assert np.all(np.isclose(var, 1) | np.isclose(var, 0))


def test_clusters_are_local_optima_with_their_silhouette(spark, sf001, matrix):
    skills, x = matrix
    rows = jobs.skill_clusters(spark, sf001).collect()
    label = {r["skill"]: r["cluster"] for r in rows}
    k = rows[0]["k"]
    labels = np.array([label[s] for s in skills])
    assert sorted(set(labels)) == list(range(1, k + 1))
    means = np.array([x[labels == c].mean(axis=0) for c in range(1, k + 1)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = dist[np.arange(len(skills)), labels - 1]
    assert np.all(own <= dist.min(axis=1) + 1e-9)
    firsts = [min(s for s in skills if label[s] == c) for c in range(1, k + 1)]
    assert firsts == sorted(firsts)
    want = _silhouette(x, labels)
    assert all(r["silhouette"] == pytest.approx(want, abs=1e-9) for r in rows)


def test_scan_chooses_highest_silhouette(spark, sf001, matrix):
    skills, _ = matrix
    scan = jobs.silhouette_scan(spark, sf001).collect()
    assert sorted(r["k"] for r in scan) == list(range(2, min(7, len(skills) - 2) + 1))
    chosen = [r for r in scan if r["chosen"]]
    assert len(chosen) == 1
    best = max(round(r["silhouette"], 9) for r in scan)
    assert round(chosen[0]["silhouette"], 9) == best
    assert chosen[0]["k"] == min(r["k"] for r in scan if round(r["silhouette"], 9) == best)


def test_projection_matches_numpy(spark, sf001, matrix):
    skills, x = matrix
    got = {r["skill"]: (r["pc1"], r["pc2"]) for r in jobs.skill_projection(spark, sf001).collect()}
    vals, vecs = np.linalg.eigh(x.T @ x)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.abs(top[:, j]).argmax(), j] < 0:
            top[:, j] = -top[:, j]
    want = x @ top
    for i, s in enumerate(skills):
        assert got[s] == (pytest.approx(want[i, 0], abs=1e-6), pytest.approx(want[i, 1], abs=1e-6))


def test_cluster_members_cover_every_skill_once(spark, sf001, matrix):
    skills, _ = matrix
    rows = jobs.cluster_members(spark, sf001).collect()
    names = [n for r in rows for n in r["members"].split(", ")]
    assert sorted(names) == skills
    assert sum(r["size"] for r in rows) == len(skills)
    for r in rows:
        members = r["members"].split(", ")
        assert members == sorted(members) and len(members) == r["size"]
