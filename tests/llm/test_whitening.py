"""Whitening against the eigenvectors of the whole covariance matrix."""

import numpy as np

from rostersync.llm.whitening import Spectrum, add_term, whiten, whole_numbers

KIND = "vec_id bigint, embedding array<double>, x string"


def test_terms_update_a_spectrum_whatever_their_direction():
    rng = np.random.default_rng(3)
    d, basis, whole = np.zeros(12), np.eye(12), np.zeros((12, 12))
    axis = np.eye(12)
    for x in [axis[3], axis[3], axis[3] * 2 + axis[4] * 1e-9, axis[0] * 1e6, *rng.normal(size=(40, 12)), np.ones(12), np.ones(12), *axis]:
        d, basis = add_term(d, basis, x)
        whole += np.outer(x, x)
        size = np.abs(whole).max()
        assert np.abs(basis @ np.diag(d) @ basis.T - whole).max() < 1e-12 * size
        assert np.abs(basis.T @ basis - np.eye(12)).max() < 1e-12 and (np.diff(d) >= 0).all()


def test_spectra_of_parts_combine_to_that_of_the_whole():
    x = np.random.default_rng(4).normal(size=(500, 9)) * np.arange(1, 10) + 7
    whole = Spectrum.empty(9)
    whole.add_vectors(x[:3])
    whole.add_vectors(x[3:200])
    part = Spectrum.empty(9)
    part.add_vectors(x[200:])
    whole.add(part.n, part.mean, (part.basis * np.sqrt(part.values)).T)
    assert np.allclose(whole.values, np.linalg.eigvalsh(np.cov(x.T, bias=True) * 500)) and np.allclose(whole.mean, x.mean(axis=0))


def test_whitened_vectors_are_those_of_the_whole_covariance(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 10)) @ np.diag([9, 7, 5, 3, 1, 1, 1, .5, .5, 0]) / 8
    rows = [(i, v.tolist(), "own") for i, v in enumerate(data)]
    odd = [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 10, ""), (903, [float("inf")] * 10, ""), (904, [1.0, 2.0], ""), (905, [], "")]
    again = [(None, data[0].tolist(), ""), (7, data[7].tolist(), ""), *[(1000 + i, data[5].tolist(), "") for i in range(300)]]
    got = whiten(whole_numbers(spark.createDataFrame(rows + odd + again, KIND).repartition(5))).collect()
    x = np.floor(data * 256).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * (400 + len(again)) and {r["n"] for r in got} == {400}
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for c in range(4):
        of = [r for r in got if r["component"] == c + 1 and r["vec_id"] is not None and r["vec_id"] < 400]
        assert abs(of[0]["explained"] / (values[::-1][c] / values.sum()) - 1) < 1e-12 and of[0]["identity_error"] < 1e-10
        side = np.sign(of[0]["whitened"] * want[of[0]["vec_id"], c])
        assert all(abs(r["whitened"] * side - want[r["vec_id"], c]) < 1e-9 and r["deviation"] == deviation[r["vec_id"]] for r in of)


def test_vectors_without_variance_and_very_large_ones(spark):
    def run(vectors):
        return whiten(whole_numbers(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], KIND))).collect()
    assert run([]) == [] and run([[1.0, 2.0]] * 3) == [] and run([[]]) == []
    flat = run([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]])
    assert {r["component"] for r in flat} == {1} and {r["explained"] for r in flat} == {1.0}
    # The first lies on the mean but for the second dimension; the others' squares don't fit in 64 bits.
    large = run([[1e12, 0.0], [2e12, 1.0], [0.0, 1.0]])
    assert {(r["vec_id"], r["deviation"]) for r in large} == {(0, 4 * 256 ** 2), (1, None), (2, None)}
