"""Periodic runs of words against a search of every period, and whitening against a direct computation."""

import hashlib
import random

import numpy as np
import pytest

from tablewright.llm import whitening, word_runs
from tests.llm import brute


def runs_by_search(words, least=12):
    """All runs as start, length, period: for each period, stretches of words equal to those a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def repetitive_texts(n, seed=3):
    """Made-up texts of few distinct words, many of them repeating a stretch up to their end."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = rng.choices("abcdefghij"[:rng.choice([1, 2, 3, 10])], k=rng.choice([11, 12, 13, 60, 150]))
        if rng.random() < 0.6:
            a = rng.randrange(len(words))
            period = 1 + (len(words) - a) // rng.randint(2, 9)
            words[a:] = [words[a + i % period] for i in range(len(words) - a)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " "]))
    return texts


def test_runs_match_a_search_of_every_period(spark):
    texts = brute.ODD_TEXTS + repetitive_texts(300) + ["x y z " * 5000, None]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in word_runs.describe_runs(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = brute.WORD.findall(text or "")
        expected = runs_by_search(words) if len(words) < 1000 else [(0, 15000, 3)]
        assert rows[i]["n_runs"] == len(expected), text
        longest = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (rows[i]["start"], rows[i]["length"], rows[i]["period"]) == longest
        assert rows[i]["exponent_milli"] == (1000 * longest[1] // longest[2] if expected else None)
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in expected)
        assert rows[i]["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert rows[i]["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()


def test_runs_of_no_documents(spark):
    assert word_runs.describe_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v, 0.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, deviation double")


@pytest.mark.parametrize("rows,size,most", [(400, 7, 32), (300, 40, 32), (6, 12, 32), (50, 5, 2)])
def test_whitening_matches_a_direct_computation(spark, tmp_path, rows, size, most):
    values = np.random.default_rng(rows).standard_normal((rows, size)).astype("float32")
    values[0] = values[1]
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    vector_table(spark, [v.tolist() for v in values] + odd).write.parquet(f"{tmp_path}/embeddings.parquet")
    if most == whitening.MOST_COMPONENTS:
        table = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
        white = table.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
        explained = table.drop_duplicates("component").sort_values("component")["explained"].to_numpy()
        deviation = table[table["component"] == 1].sort_values("vec_id")["deviation"].tolist()
        assert table["identity_error"].nunique() == 1 and table["identity_error"][0] < 1e-8 and set(table["n"]) == {rows}
    else:
        table = spark.read.parquet(f"{tmp_path}/embeddings.parquet")
        out, basis = whitening.whiten(table.withColumn("embedding", whitening.fixed_point(table["embedding"])), most=most)
        found = sorted(out.collect())
        white, deviation, explained = np.array([r[2] for r in found]), [r[1] for r in found], np.array(basis.explained)
    x = np.floor(64 * values.astype(float)).astype(np.int64) + 1_000_000
    assert deviation == ((rows * x - x.sum(0)) ** 2).sum(1).tolist()
    centred = x - x.sum(0) / rows
    cov = centred.T @ centred / rows
    variances, vectors = np.linalg.eigh(cov)
    k = min(most, size, np.linalg.matrix_rank(centred, tol=1e-6))
    variances, vectors = variances[::-1][:k], vectors[:, ::-1][:, :k]
    assert white.shape == (rows, k) and np.allclose(explained, variances / np.trace(cov), rtol=1e-9)
    expected = centred @ vectors / np.sqrt(variances)
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-6)


def test_equal_eigenvalues_get_orthogonal_vectors():
    turn, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((30, 30)))
    values = np.array([5.0] * 10 + [3.0] * 10 + [1.0] * 10)
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = whitening.principal_components((matrix + matrix.T) / 2, 25)
    assert np.allclose(found, values[:25]) and np.allclose(vectors.T @ vectors, np.eye(25)) and np.allclose(matrix @ vectors, vectors * found)


def test_whitening_without_spread_or_rows(spark):
    schema = "vec_id long, embedding array<long>"
    for rows in ([], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4]), (2, [3, 4])], [(1, [])]):
        out, basis = whitening.whiten(spark.createDataFrame(rows, schema))
        assert [list(r["whitened"]) for r in out.collect()] == [[]] * len(rows) and basis.explained == []
    out, _ = whitening.whiten(spark.createDataFrame([(1, [5]), (2, [5, 7]), (3, None)], schema))
    assert sorted(abs(r["whitened"][0]) for r in out.collect()) == [1.0, 1.0]
