"""Skill clustering: incidence, co-occurrence, row profiles, z-scores, k-means
with a silhouette scan, a two-component PCA projection and cluster membership.

The heavy part is the first two steps, which read every posting: the skill
lists are exploded, made distinct per posting (a shuffle on (job_id, skill),
which has no hot key) and paired within each posting. Everything after works on
the skill-by-skill co-occurrence table, whose size is bounded by the square of
the skill vocabulary, not by the number of postings.

k-means runs every (k, start) pair at once as DataFrame iterations (many tiny
separate fits would be dominated by per-job overhead); the principal components
come from products with the sparse co-occurrence table.
Silhouettes need plain Euclidean distances, which MLlib's evaluator does not
offer (it uses squared distances), so they come from a skill-by-skill distance
table joined to each candidate partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.plan import broadcast_bounded, scalars, written
from laborlens.operators.skills import explode_skills
from laborlens.session import checkpoint_dir


def skill_incidence(postings: DataFrame) -> DataFrame:
    """(job_id, skill, postings): one row per distinct listed (posting, skill), with
    the number of postings listing the skill repeated on each of its rows."""
    pairs = explode_skills(postings).dropDuplicates(["job_id", "skill"])
    per_skill = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    # One row per distinct skill name: adaptive execution broadcasts it once its
    # measured size is small, so the (possibly skewed) incidence rows are read
    # locally instead of being gathered by skill.
    return pairs.join(per_skill, "skill").select("job_id", "skill", "postings")


def skill_cooccurrence_matrix(incidence: DataFrame) -> DataFrame:
    """(skill_1, skill_2, co_postings) for ordered pairs of different skills listed
    by the same posting; symmetric, no diagonal, only pairs that co-occur."""
    per_post = incidence.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("s"))
    pairs = per_post.select(F.explode(F.flatten(F.transform(
        F.col("s"), lambda a: F.transform(F.filter(F.col("s"), lambda b: b != a),
                                          lambda b: F.struct(a.alias("skill_1"), b.alias("skill_2")))))).alias("p"))
    return (pairs.groupBy(F.col("p.skill_1").alias("skill_1"), F.col("p.skill_2").alias("skill_2"))
            .agg(F.count(F.lit(1)).alias("co_postings")))


def _skill_grid(skills: DataFrame) -> DataFrame:
    """(skill, feature) for every ordered pair of skills, diagonal included."""
    return skills.crossJoin(skills.select(F.col("skill").alias("feature")))


def _shares(matrix: DataFrame) -> DataFrame:
    """(skill, feature, value): co-occurrence counts divided by the sum of their row."""
    sums = matrix.groupBy("skill_1").agg(F.sum("co_postings").alias("_sum"))
    return (matrix.join(sums, "skill_1")
            .select(F.col("skill_1").alias("skill"), F.col("skill_2").alias("feature"),
                    (F.col("co_postings") / F.col("_sum")).alias("value")))


def skill_profiles(incidence: DataFrame, matrix: DataFrame) -> DataFrame:
    """(skill, feature, value): each skill's co-occurrence row divided by its sum,
    0 off the co-occurring pairs, on the diagonal and for a skill that never co-occurs."""
    skills = incidence.select("skill").distinct()
    return (_skill_grid(skills).join(_shares(matrix), ["skill", "feature"], "left")
            .select("skill", "feature", F.coalesce("value", F.lit(0.0)).alias("value")))


def standardize_profiles(profiles: DataFrame) -> DataFrame:
    """(skill, feature, z): z-score per feature over all skills with the population
    deviation; 0 for every skill of a constant feature."""
    stats = profiles.groupBy("feature").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col("value") - F.col("_m")) / F.col("_sd")).otherwise(F.lit(0.0))
    return profiles.join(stats, "feature").select("skill", "feature", z.alias("z"))


def skill_vectors(features: DataFrame) -> DataFrame:
    """(skill, values, features): each skill's z-scores as an array and an ML vector,
    in feature-name order."""
    return (features.groupBy("skill")
            .agg(F.array_sort(F.collect_list(F.struct("feature", "z"))).alias("_p"))
            .select("skill", F.col("_p.z").alias("values"))
            .withColumn("features", array_to_vector("values")))


def _distances(vectors: DataFrame) -> DataFrame:
    """(s1, s2, d): Euclidean distance between every two skill vectors."""
    right = broadcast_bounded(vectors.select(F.col("skill").alias("s2"), F.col("values").alias("v2")))
    sq = F.aggregate(F.zip_with("values", "v2", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, b: a + b)
    return (vectors.select(F.col("skill").alias("s1"), "values").join(right, how="cross")
            .select("s1", "s2", F.sqrt(sq).alias("d")))


def silhouettes(distances: DataFrame, assignment: DataFrame) -> DataFrame:
    """(k, skill, s): silhouette of each skill under each partition of ``assignment``
    (k, skill, cluster), from Euclidean distances; 0 for a skill alone in its cluster."""
    a2 = assignment.select("k", F.col("skill").alias("s2"), F.col("cluster").alias("c2"))
    own = assignment.select("k", F.col("skill").alias("s1"), F.col("cluster").alias("c1"))
    per = (distances.join(a2, "s2")
           .groupBy("k", "s1", "c2").agg(F.sum("d").alias("_sum"), F.count(F.lit(1)).alias("_n"))
           .join(own, ["k", "s1"]))
    inside = F.col("c2") == F.col("c1")
    scored = per.groupBy("k", "s1").agg(
        F.max(F.when(inside, F.col("_n"))).alias("_size"),
        F.max(F.when(inside, F.try_divide(F.col("_sum"), F.col("_n") - 1))).alias("_a"),
        F.min(F.when(~inside, F.col("_sum") / F.col("_n"))).alias("_b"))
    s = F.when((F.col("_size") <= 1) | F.col("_b").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col("_b") - F.col("_a"), F.greatest("_a", "_b")), F.lit(0.0)))
    return scored.select("k", F.col("s1").alias("skill"), s.alias("s"))


def _sq_dist(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def kmeans_starts(vectors: DataFrame, ks: list[int], restarts: int, seed: int) -> tuple[list[tuple[int, int, int, float, int]], DataFrame]:
    """Lloyd's k-means for every (k, start) at once, as DataFrame jobs.

    Start ``r`` of ``k`` seeds its centres with the first ``k`` skills in the
    order of a hash of (seed + r, skill). Each iteration broadcasts the centres of
    all starts (bounded by starts x k x features, not by the data), assigns every
    skill vector to its nearest centre per start in one array expression, and
    averages the members of each cluster with a grouped aggregate, all in one
    job per iteration. Iteration stops when an assignment of all starts recurs: then
    no skill changes its cluster any more. Members are compared, not centres, whose last
    digits depend on the order of sums. A cluster that loses every member moves to the
    skill farthest from its own centre.

    Only centres and per-cluster costs reach the driver. Returns ``(runs,
    assignment)``: ``runs`` lists ``(run, k, seed, inertia, non_empty_clusters)``
    per start, and ``assignment`` is the lazy (run, skill, cluster) table under
    the final centres.
    """
    spark = vectors.sparkSession
    pts = vectors.select("skill", "values")
    runs = [(i, k, seed + r) for i, (k, r) in enumerate((k, r) for k in ks for r in range(restarts))]
    runs_df = F.broadcast(spark.createDataFrame(runs, "run int, k int, seed int"))
    order = Window.partitionBy("run").orderBy(F.xxhash64("seed", "skill"), "skill")
    init = (pts.join(runs_df, how="cross").withColumn("_o", F.row_number().over(order))
            .where(F.col("_o") <= F.col("k")).select("run", (F.col("_o") - 1).alias("cluster"), "values"))
    centers = {(r["run"], r["cluster"]): list(r["values"]) for r in init.collect()}

    def assign(current):
        # The centres are grouped per start here, where they already are, so
        # an iteration needs no shuffle before its assignment step.
        per_run: dict[int, list] = {}
        for (run, c), vals in sorted(current.items()):
            per_run.setdefault(run, []).append((c, vals))
        cdf = spark.createDataFrame(sorted(per_run.items()),
                                    "run int, centers array<struct<cluster: int, values: array<double>>>")
        nearest = F.array_min(F.transform("centers", lambda c: F.struct(
            _sq_dist(F.col("values"), c["values"]).alias("d"), c["cluster"].alias("cluster"))))
        return (pts.join(F.broadcast(cdf), how="cross")
                .select("run", "skill", "values", nearest.alias("_n"))
                .select("run", "skill", "values", F.col("_n.d").alias("d"), F.col("_n.cluster").alias("cluster")))

    cost: dict[int, float] = {}
    used: dict[int, int] = {}
    seen: set[frozenset] = set()
    while True:
        # One job per iteration: assignment and the new means of every start.
        means = (assign(centers)
                 .groupBy("run", "cluster")
                 .agg(Summarizer.mean(array_to_vector("values")).alias("m"), F.sum("d").alias("d"),
                      F.bit_xor(F.xxhash64("skill")).alias("members"),
                      F.max(F.struct("d", "skill", "values")).alias("far"))
                 .select("run", "cluster", vector_to_array("m").alias("m"), "d", "members", "far").collect())
        cost, used, far = {}, {}, {}
        for r in means:
            cost[r["run"]] = cost.get(r["run"], 0.0) + r["d"]
            used[r["run"]] = used.get(r["run"], 0) + 1
            far.setdefault(r["run"], []).append(r["far"])
        state = frozenset((r["run"], r["cluster"], r["members"]) for r in means)
        if state in seen:
            break
        seen.add(state)
        filled = {(r["run"], r["cluster"]): list(r["m"]) for r in means}
        for run, cluster in sorted(centers.keys() - filled.keys()):
            far[run].sort(key=lambda f: (f["d"], f["skill"]))
            if far[run] and far[run][-1]["d"] > 0:
                filled[run, cluster] = list(far[run].pop()["values"])
        centers |= filled
    summary = [(run, k, s, cost[run], used[run]) for run, k, s in runs]
    return summary, assign(centers).select("run", "skill", "cluster")


def _scan(features: DataFrame, restarts: int = 10, seed: int = 42, max_k: int = 7):
    """Run k-means for each candidate k, keep the start with the lowest inertia (one with
    an empty cluster only if all have one, as with fewer than k different profiles), and
    score every kept partition by its silhouette.
    Returns (vectors, scores, assignment, inertia)."""
    spark = features.sparkSession
    # Every k-means iteration reads the vectors: a reliable checkpoint in the
    # shared folder cuts their lineage, so a lost executor costs a re-read of
    # this small table, not a recomputation from the postings.
    checkpoint_dir(spark)
    vectors = skill_vectors(features).checkpoint(eager=True)
    (n,) = scalars(vectors, F.count(F.lit(1)))
    if n < 4:
        raise ValueError(f"silhouette scan needs at least 4 skills, got {n}")
    ks = list(range(2, min(max_k, n - 2) + 1))
    summary, by_run = kmeans_starts(vectors, ks, restarts, seed)
    best: dict[int, tuple[int, float, int, int]] = {}
    for run, k, s, inertia, non_empty in summary:
        best[k] = min(best.get(k, (k, inertia, s, run)), (k - non_empty, inertia, s, run))
    kept = F.broadcast(spark.createDataFrame([(run, k) for k, (*_, run) in sorted(best.items())],
                                             "run int, k int"))
    assignment = by_run.join(kept, "run").select("k", "skill", "cluster").cache()
    distances = _distances(vectors).cache()
    per_skill = silhouettes(distances, assignment)
    scores = per_skill.groupBy("k").agg(F.avg("s").alias("silhouette"))
    inertia = {k: float(best[k][1]) for k in best}
    return vectors, scores, assignment, inertia


def _chosen(scores: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc(F.round("silhouette", 9)), F.asc("k"))
    return scores.withColumn("chosen", F.row_number().over(w) == 1)


def silhouette_scan(features: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """(k, silhouette, inertia, chosen) for k = 2 .. min(7, |S| - 2)."""
    spark = features.sparkSession
    _, scores, _, inertia = _scan(features, restarts, seed)
    inert = spark.createDataFrame(sorted(inertia.items()), "k int, inertia double")
    return (_chosen(scores).join(inert, "k")
            .select(F.col("k").cast("int").alias("k"), "silhouette", "inertia", "chosen"))


def skill_clusters(features: DataFrame, restarts: int = 10, seed: int = 42) -> DataFrame:
    """(skill, cluster, k, silhouette) at the chosen k; clusters numbered 1..k in
    order of each cluster's smallest skill name."""
    _, scores, assignment, _ = _scan(features, restarts, seed)
    chosen = _chosen(scores).where("chosen").select("k", "silhouette")
    part = assignment.join(chosen, "k")
    first = part.groupBy("cluster").agg(F.min("skill").alias("_first"))
    number = first.select("cluster", F.row_number().over(Window.orderBy("_first")).alias("_no"))
    return (part.join(number, "cluster")
            .select("skill", F.col("_no").cast("int").alias("cluster"), F.col("k").cast("int").alias("k"),
                    "silhouette"))


def skill_projection(incidence: DataFrame, matrix: DataFrame, dims: int = 2, directions: int = 64,
                     tolerance: float = 1e-10) -> DataFrame:
    """(skill, pc1, pc2, ...): projection of each standardized profile on the ``dims``
    leading principal components, each signed so its largest-magnitude loading is positive.

    Subspace iteration: ``directions`` trial vectors are multiplied by Z'Z, Z being the
    table of standardized profiles, until the leading ones no longer turn. Z itself is never
    built. A product needs the shares of co-occurring pairs alone, as centring adds one
    number per trial vector. Spark's driver holds ``directions`` numbers per skill.
    With fewer skills than ``dims``, the remaining coordinates are 0.
    """
    shares = _shares(matrix)
    lists = shares.groupBy("skill").agg(F.collect_list("feature").alias("features"), F.collect_list("value").alias("shares"))
    rows = written(incidence.select("skill").distinct().join(lists, "skill", "left"), "skill_shares")
    cells = rows.select(F.explode(F.arrays_zip("features", "shares")).alias("c")).select("c.*")
    stats = {r["features"]: r for r in cells.groupBy("features").agg(
        F.count(F.lit(1)).alias("n"), F.avg("shares").alias("mean"), F.var_pop("shares").alias("var")).collect()}
    names = sorted(r["skill"] for r in rows.select("skill").collect())
    size, place = len(names), {s: i for i, s in enumerate(names)}
    mean, scale = np.zeros(size), np.zeros(size)
    for name, r in stats.items():  # all other values of the column are 0
        m = r["mean"] * r["n"] / size
        spread = (r["n"] * (r["var"] + (r["mean"] - m) ** 2) + (size - r["n"]) * m * m) / size
        mean[place[name]], scale[place[name]] = m, spread ** -0.5 if spread > 0 else 0.0

    def projected(batches: Iterator[pd.DataFrame], loads: np.ndarray) -> Iterator[tuple]:
        """Each skill with its features' places, its shares and its row of Z times the vectors."""
        centre = mean @ loads
        for batch in batches:
            for skill, features, values in batch.itertuples(index=False):
                at = [place[f] for f in features] if features is not None else []
                values = np.asarray(values if features is not None else [], dtype=float)
                yield skill, at, values, values @ loads[at] - centre

    def times(v: np.ndarray) -> np.ndarray:
        """Z'Z v, summed up over tasks."""
        loads = scale[:, None] * v

        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums, all_rows = np.zeros_like(loads), np.zeros(loads.shape[1])
            for _, at, values, y in projected(batches, loads):
                sums[at] += np.outer(values, y)
                all_rows += y
            yield pd.DataFrame({"at": range(size), "w": list(sums - np.outer(mean, all_rows))})

        out = np.zeros_like(loads)
        for r in (rows.mapInPandas(task, "at int, w array<double>").groupBy("at")
                  .agg(vector_to_array(Summarizer.sum(array_to_vector("w"))).alias("w")).collect()):
            out[r["at"]] = r["w"]
        return scale[:, None] * out

    v = np.linalg.qr(np.random.default_rng(0).normal(size=(size, min(directions, size))))[0]
    while size:
        w = times(v)
        values, turn = np.linalg.eigh(v.T @ w)
        turn = turn[:, ::-1]
        v, w, values = v @ turn, w @ turn, values[::-1]
        missed = np.linalg.norm(w[:, :dims] - v[:, :dims] * values[:dims], axis=0)
        if missed.max() <= tolerance * max(values[0], 1e-300):
            break
        v = np.linalg.qr(w)[0]
    top = np.zeros((size, dims))
    top[:, :v.shape[1]] = v[:, :dims]
    if size:
        top *= np.where(top[np.abs(top).argmax(axis=0), range(dims)] < 0, -1.0, 1.0)

    loads = scale[:, None] * top
    centre = mean @ loads
    per_feature = rows.sparkSession.createDataFrame(
        [(name, own.tolist()) for name, own in zip(names, loads)], "features string, loads array<double>")
    cells = rows.select("skill", F.explode_outer(F.arrays_zip("features", "shares")).alias("c")).select("skill", "c.*")
    return cells.join(per_feature, "features", "left").groupBy("skill").agg(*[
        (F.coalesce(F.sum(F.col("shares") * F.col("loads")[j]), F.lit(0.0)) - float(centre[j])).alias(f"pc{j + 1}")
        for j in range(dims)])


def cluster_members(clusters: DataFrame) -> DataFrame:
    """(cluster, size, members): each cluster's skill count and sorted member names."""
    return (clusters.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("size"),
                 F.array_join(F.array_sort(F.collect_list("skill")), ", ").alias("members")))
