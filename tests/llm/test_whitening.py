import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playtally.llm import queries
from playtally.llm.whitening import Whitening, fit_whitening
from tests.llm.texts import table

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0, 0, 0],
    [float("nan")] * 5,
    [0, 0, 0, 0, float("-inf")],
    [1.0, 2.0],
]


def make_embeddings_df(spark, vectors):
    df = table(
        spark, enumerate(vectors), vec_id=pa.int64(), embedding=pa.list_(pa.float64())
    ).repartition(3)
    return df.withColumns(
        dict.fromkeys(("vector", "length", "count", "whitened"), lit("theirs"))
    )


def generate_vectors_with_std(
    std_devs: list[float], count: int = 400
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-mean vectors with exactly these standard deviations along random orthonormal axes, plus the axes."""
    rng, dim = np.random.default_rng(0), len(std_devs)
    noise = rng.normal(size=(count, dim))
    axes = np.linalg.qr(rng.normal(size=(dim, dim))).Q
    return (
        np.linalg.qr(noise - noise.mean(axis=0)).Q * np.sqrt(count) * std_devs @ axes,
        axes,
    )


@pytest.mark.parametrize("scale", [1.0, 1e180, 1e-180])
def test_recovers_components_of_ill_conditioned_data(spark, scale):
    std_devs = [1.0, 1e-3, 1e-6, 1e-9, 1e-11]
    matrix, axes = generate_vectors_with_std(std_devs)
    df = make_embeddings_df(spark, [*(scale * matrix).tolist(), *INVALID_VECTORS])
    whitening = fit_whitening(df)
    assert whitening.count == len(matrix)
    assert whitening.deviations / scale == pytest.approx(std_devs, rel=1e-4, abs=0)
    assert abs(whitening.components @ axes.T) == pytest.approx(np.eye(5), abs=1e-6)
    assert whitening.identity_error(df) < 1e-4


def test_preserves_rows_and_maps_invalid_vectors_to_null(spark):
    matrix = generate_vectors_with_std([5, 4, 3, 2, 1])[0] + 1000
    df = make_embeddings_df(spark, [*INVALID_VECTORS, *matrix.tolist()])
    whitened_df = fit_whitening(df).leading(3).apply(df)
    assert whitened_df.columns == df.columns
    actual = [row.whitened for row in whitened_df.orderBy("vec_id").collect()]
    assert actual[: len(INVALID_VECTORS)] == [None] * len(INVALID_VECTORS)
    assert np.cov(
        np.array(actual[len(INVALID_VECTORS) :]).T, bias=True
    ) == pytest.approx(np.eye(3), abs=1e-10)


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        ([[0.1, 0.7, 0.3]] * 30, 0),
        ([[0.0, 0.0]] * 2, 0),
        ([[1.0, 2, 3, 4], [0, 2, 1, 9]], 1),
        ([[i, i * i, 7, i - i * i, 0] for i in range(50)], 2),
    ],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    df = make_embeddings_df(spark, vectors)
    whitening = fit_whitening(df)
    assert whitening.explained.sum() == pytest.approx(min(rank, 1))
    assert whitening.identity_error(df) < 1e-9
    assert [len(row.whitened) for row in whitening.apply(df).collect()] == [rank] * len(
        vectors
    )


def test_query_matches_eigendecomposition_of_distinct_vectors(
    spark, sample_dir, tmp_path
):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:1] * 200
    make_embeddings_df(spark, vectors + INVALID_VECTORS).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = (
        queries.whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )

    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    columns = {
        name: actual[name].to_numpy().reshape(len(quantized), 4)
        for name in actual.column_names
    }
    assert columns["whitened"] == pytest.approx(
        expected * np.sign(expected[0] * columns["whitened"][0]), abs=1e-9
    )
    assert columns["explained"][0] == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert (
        columns["deviation"].T
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["n"] == len(distinct)).all() and (
        columns["component"] == [1, 2, 3, 4]
    ).all()
    assert columns["identity_error"].max() < 1e-12


def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path):
    make_embeddings_df(spark, INVALID_VECTORS[:-1]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("count", [0, 1, 30])
def test_whitening_round_trips_through_parquet(spark, tmp_path, count):
    fitted = fit_whitening(
        spark.range(count).selectExpr(
            "array(sin(id), cos(3 * id), id / 7) AS embedding"
        )
    )
    fitted.as_table(spark).write.parquet(str(tmp_path / "axes"))
    loaded = Whitening.from_table(spark.read.parquet(str(tmp_path / "axes")))
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
