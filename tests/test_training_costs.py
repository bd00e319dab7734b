"""Tests that one-time training work is not repeated per step, sync interval, epoch or checkpoint."""

import math

import numpy as np
import pytest
from reelrank.operators.encoder import SequenceEncoder
from reelrank.settings import DEFAULTS

FREQUENT_SYNC_SETTINGS = DEFAULTS.updated(
    train={"validate": False, "replicas": 2, "sync_steps": 4}
)


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that collects the positional arguments of each subsequent call."""
    original_func, calls = getattr(target, name), []
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original_func(*args, **kwargs),
    )
    return calls


def test_new_model_reuses_cached_erfc_lookup_table(monkeypatch):
    encoder = SequenceEncoder.initial(DEFAULTS.encoder)
    sequence = (np.eye(3, 48), np.array([3]))
    expected = encoder.transformer().embed(*sequence)
    calls = record_calls(monkeypatch, math, "erfc")
    assert (
        np.array_equal(encoder.transformer().embed(*sequence), expected) and not calls
    )
