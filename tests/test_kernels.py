"""Tests for the numerical kernels against known values, brute-force references and finite differences."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels.arrays import normalize_rows
from reelrank.kernels.attention import (
    Dropout,
    Transformer,
    named_weights,
    weight_shapes,
)
from reelrank.kernels.objective import Objective, negative_mask
from reelrank.kernels.ranking import QueryBlock, find_candidates, merge_top_k
from reelrank.operators.encoder import SequenceEncoder
from reelrank.settings import LOSSES, POOLING_MODES, EncoderSettings, LossSettings
from tests import brute_force

LENGTHS = np.array([1, 32, 3, 2, 9, 1, 17, 4])


def make_random_weights(config, noise_std=0.2):
    initial_weights = SequenceEncoder.initial(config).weights
    return initial_weights + np.random.default_rng(1).normal(
        0, noise_std, len(initial_weights)
    )


def make_ragged_input(width):
    """Generate randomly masked sequences. The third starts with a masked vector and the fourth is fully masked."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(LENGTHS.sum(), width)) * (
        rng.random((LENGTHS.sum(), 1)) < 0.8
    )
    vectors[[33, 36, 37]] = 0
    return vectors


def estimate_directional_derivative(function, point, direction, step=1e-6):
    return (function(point + step * direction) - function(point - step * direction)) / (
        2 * step
    )


@pytest.mark.parametrize("deviation", [0.2, 3.0])
@pytest.mark.parametrize("mode", POOLING_MODES)
def test_batched_embeddings_match_per_sequence_reference(mode, deviation):
    config = EncoderSettings(pooling=mode)
    weights = make_random_weights(config, deviation)
    vectors = make_ragged_input(48)
    sequences = np.split(vectors, np.cumsum(LENGTHS)[:-1])
    expected = [
        brute_force.encode(sequence, named_weights(config, weights), mode)
        for sequence in sequences
    ]
    assert np.allclose(
        Transformer(config, weights).embed(vectors, LENGTHS),
        expected,
        rtol=0,
        atol=1e-11,
    )
    assert np.allclose(
        Transformer(config, weights.astype(np.float32)).embed(vectors, LENGTHS),
        expected,
        atol=1e-3,
    )


def test_right_padding_is_ignored_and_fully_masked_sequence_embeds_to_zero():
    model = Transformer(EncoderSettings(), make_random_weights(EncoderSettings()))
    vectors = make_ragged_input(48)[1:6]
    padded_embeddings = model.embed(
        np.vstack([vectors, np.zeros((9, 48))]), np.array([12, 2])
    )
    assert np.allclose(
        padded_embeddings[0], model.embed(vectors, np.array([5]))[0], rtol=0, atol=1e-14
    )
    assert not padded_embeddings[1].any()
    assert not model.embed(np.zeros((3, 48)), np.array([3])).any()


def test_weight_initialization():
    weights = named_weights(
        EncoderSettings(), SequenceEncoder.initial(EncoderSettings()).weights
    )
    assert sum(values.size for values in weights.values()) == 15_984
    assert (
        (weights["gain_1"] == 1).all()
        and not weights["shift_0"].any()
        and not weights["b_q"].any()
    )
    assert (
        weights["w_2"].std() == pytest.approx(0.02, rel=0.1)
        and weights["seg_emb"].all()
    )


@pytest.mark.parametrize(
    ("mode", "dropout"), [*((mode, 0) for mode in POOLING_MODES), ("mean", 0.3)]
)
def test_weight_gradients_match_finite_differences(mode, dropout):
    config = EncoderSettings(width=8, layers=2, heads=2, pooling=mode)
    weights = make_random_weights(config)
    vectors = make_ragged_input(8)
    rng = np.random.default_rng(3)
    grad_output = rng.normal(size=(len(LENGTHS), 8))

    def forward(params):
        return Transformer(config, params).forward(vectors, LENGTHS, Dropout(dropout))

    embeddings, backward = forward(weights)
    assert np.allclose(
        embeddings, Transformer(config, weights).embed(vectors, LENGTHS)
    ) == (dropout == 0)
    gradient = backward(grad_output)
    for name, shape in weight_shapes(config).items():
        direction = np.zeros_like(weights)
        named_weights(config, direction)[name][:] = rng.normal(size=shape)
        numerical_derivative = estimate_directional_derivative(
            lambda params: (forward(params)[0] * grad_output).sum(), weights, direction
        )
        assert gradient @ direction == pytest.approx(
            numerical_derivative, rel=1e-5, abs=1e-6
        ), name


USERS = np.array([[[1, 0], [0, 1], [0.6, 0.8]]])
CANDIDATES = np.array([[[0.8, 0.6], [0, 1], [1, 0], [-1, 0], [0.8, 0.6], [0, -1]]])
USER_IDS = np.array([[1, 2, 1]])
CANDIDATE_IDS = np.array([[10, 20, 30, 40, 10, 50]])


def test_negative_mask_excludes_accidental_hits():
    mask = negative_mask(USER_IDS, CANDIDATE_IDS)[0]
    assert [np.flatnonzero(row).tolist() for row in mask] == [
        [1, 3, 5],
        [0, 2, 3, 4, 5],
        [1, 3, 4, 5],
    ]


@pytest.mark.parametrize(
    ("ratings", "loss", "expected"),
    [
        (
            [5, 3, 1],
            {},
            "1.4 0.933787 2.333787 19.456667 20.856667 8.559243 3.855244 6.584407 2.026667",
        ),
        (
            [5, 3, 1],
            dict(mining_ratio=0.5),
            "1.4 -inf -inf 26.8 28.2 4.283810 -4.84 8.691616 4.16",
        ),
        (
            [5, -3, 0],
            dict(sigma=2, margin=0.5),
            "1 0.433436 1.433436 23.093333 24.093333 14.737826 8.698306 8.681731 7.26",
        ),
        (
            [5, -3, 0],
            dict(sigma=2, margin=0.5, mining_ratio=1),
            "1 -0.4 0.6 25.333333 26.333333 14.553844 8.511753 10.700052 9.5",
        ),
    ],
)
def test_losses_match_hand_computed_values(ratings, loss, expected):
    objective = Objective(
        USERS,
        CANDIDATES,
        np.array([ratings]),
        USER_IDS,
        CANDIDATE_IDS,
        LossSettings(**loss),
    )
    values = [objective.term(name).value[0] for name in LOSSES]
    assert values == pytest.approx(
        [float(number) for number in expected.split()], abs=1e-6
    )


@pytest.mark.parametrize(("rating", "mine"), [(4, -math.inf), (0, 0)])
def test_losses_handle_row_without_negatives(rating, mine):
    labels = np.array([[rating]]), USER_IDS[:, :1], np.array([[10, 10]])
    objective = Objective(USERS[:, :1], CANDIDATES[:, [0, 4]], *labels, LossSettings())
    values = {name: objective.term(name).value[0] for name in LOSSES}
    assert (values["mine"], values["uniformity"]) == (mine, -math.inf)
    assert (
        values["contrastive"]
        == values["infonce"]
        == values["pairwise_hinge"]
        == values["pairwise_logistic"]
        == 0
    )
    assert all(
        np.isfinite(gradient).all()
        for name in LOSSES
        for gradient in objective.term(name).gradients()
    )


@pytest.mark.parametrize("ratio", [None, 1.25])
@pytest.mark.parametrize("name", [*LOSSES, "repelling"])
def test_loss_gradients_match_finite_differences(name, ratio):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.normal(size=(2, 18, 5)))
    direction = rng.normal(size=(2, 18, 5))
    labels = (
        rng.integers(-1, 6, (2, 6)),
        rng.integers(0, 4, (2, 6)),
        rng.integers(0, 9, (2, 12)),
    )

    def compute_loss(embeddings):
        loss_settings = LossSettings(margin=0.7, sigma=1.5, mining_ratio=ratio)
        return Objective(
            embeddings[:, :6], embeddings[:, 6:], *labels, loss_settings
        ).term(name)

    gradient = np.concatenate(compute_loss(vectors).gradients(), axis=1)
    numerical_derivative = estimate_directional_derivative(
        lambda x: compute_loss(x).value.sum(), vectors, direction
    )
    assert (gradient * direction).sum() == pytest.approx(numerical_derivative, rel=1e-5)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([0, 1, 7, 300, 9000]),
    st.sampled_from([2, 50, 5000]),
    st.integers(1, 3),
)
def test_top_k_ranking_matches_full_sort(seed, n_movies, n_distinct, n_blocks):
    rng = np.random.default_rng(seed)
    ids = np.arange(n_movies) * 3 - 9
    movies = normalize_rows(rng.normal(size=(n_distinct, 6)))[
        rng.integers(0, n_distinct, n_movies)
    ]
    queries = normalize_rows(np.vstack([np.zeros(6), rng.normal(size=(4, 6))]))
    top_k = rng.choice([1, 20, 20, 20, 20, 20, 33, 1500, 10**6], 5)
    excluded_ids = rng.integers(-9, 3 * n_movies, (5, 400))
    block = QueryBlock.of(
        queries, top_k, np.repeat(np.arange(5), 400), excluded_ids.ravel()
    )
    partial_results = [
        candidates
        for offset in range(n_blocks)
        for candidates in find_candidates(
            block, np.arange(5), ids[offset::n_blocks], movies[offset::n_blocks]
        )
    ]
    matches, rank = merge_top_k(partial_results, top_k)
    for row in range(5):
        expected = brute_force.get_top_movies(
            queries[row], dict(zip(ids, movies)), excluded_ids[row], top_k[row]
        )
        assert matches.movie_id[matches.row == row].tolist() == [
            movie_id for movie_id, _ in expected
        ]
        assert rank[matches.row == row].tolist() == list(range(1, len(expected) + 1))
