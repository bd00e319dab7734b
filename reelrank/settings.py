"""Settings that affect job results. They are saved with checkpoints, stores and bundles."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, fields, replace

SUBSETS = ("train", "val", "test", "predict")
POOLING_MODES = (
    "mean",
    "mean_sqrt_len_tokens",
    "max",
    "weightedmean",
    "lasttoken",
    "cls",
)
LOSSES = (
    "alignment",
    "uniformity",
    "alignment_uniformity",
    "contrastive",
    "alignment_contrastive",
    "infonce",
    "mine",
    "pairwise_logistic",
    "pairwise_hinge",
)
CUSTOM_LOSS = "pairwise_custom"
SEARCH_METHODS = ("exact", "cells", "codes")


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise ValueError(message)


def require_choice(label: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``choices``."""
    require(
        value in choices, f"unknown {label} {value!r}; choose from {', '.join(choices)}"
    )


@dataclass(frozen=True)
class SplitSettings:
    """Train on the earliest ``train_share`` of each group and validate on the most active ``val_share`` of groups."""

    group: str = "user_id"
    order: str = "epoch_s"
    train_share: float = 0.8
    val_share: float = 0.2

    def __post_init__(self) -> None:
        require(0 < self.train_share <= 1, "train_share must be above 0 and at most 1")
        require(0 <= self.val_share <= 1, "val_share must lie between 0 and 1")

    def require_user_timelines(self) -> None:
        """Require a per-user temporal split, so a user's held-out ratings never precede their training ratings."""
        require(
            (self.group, self.order) == ("user_id", "epoch_s"),
            "models need the split by user_id and epoch_s",
        )


@dataclass(frozen=True)
class ExampleSettings:
    """Lookback window and batch size for training examples."""

    window_s: int = 28 * 24 * 3600
    batch_size: int = 32

    def __post_init__(self) -> None:
        require(self.window_s > 1, "window_s must be above 1")
        require(self.batch_size > 0, "batch_size must be positive")


@dataclass(frozen=True)
class EncoderSettings:
    """Sequence encoder architecture. With ``layers=0``, the encoder has no weights and only pools its input."""

    width: int = 48
    layers: int = 1
    heads: int = 12
    max_len: int = 32
    pooling: str = "mean"

    def __post_init__(self) -> None:
        require_choice("pooling mode", self.pooling, POOLING_MODES)
        require(self.max_len > 1, "max_len must leave room for the profile and a movie")
        require(
            self.layers == 0 or self.width % self.heads == 0,
            "width must be a multiple of heads",
        )

    @property
    def history_len(self) -> int:
        """Maximum number of movies in a sequence, with the first position reserved for the user profile."""
        return self.max_len - 1


@dataclass(frozen=True)
class PairwiseLoss:
    """User-defined pairwise loss. ``term`` maps an array of scores (negative within the margin) to loss values.

    A score is ``sigma * sign(rating) * (distance to a negative - distance to the rated movie) - margin``. ``slope``
    is the derivative of ``term``; if omitted, it is approximated with central differences.
    """

    term: Callable
    slope: Callable | None = None


@dataclass(frozen=True)
class LossSettings:
    """Training objective. If ``mining_ratio`` is set, keep the hardest ``ratio * batch size`` negatives per row.

    The name ``pairwise_custom`` selects the ``custom`` loss, which holds callables and so is not serialized.
    """

    name: str = "pairwise_hinge"
    margin: float = 1.0
    sigma: float = 1.0
    mining_ratio: float | None = None
    custom: PairwiseLoss | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        require_choice("loss", self.name, (*LOSSES, CUSTOM_LOSS))
        require(
            self.mining_ratio is None or self.mining_ratio >= 0,
            "mining_ratio must not be negative",
        )


@dataclass(frozen=True)
class TrainSettings:
    """Optimiser, distributed training and early stopping settings.

    Exactly ``replicas`` model replicas are merged every ``sync_steps`` steps, regardless of cluster or data size, so
    the weights are reproducible for the same settings. Increase both for a large rating log. Training stops after
    ``max_epochs``, after ``patience`` consecutive validations that improve by at most ``min_delta``, or at the end of
    the epoch in which ``max_seconds`` elapses.

    Losses are logged for every batch. With ``audit`` enabled, they are computed in double precision, and weights are
    also logged at step 0, at every power-of-two step and at the last step of each epoch.
    """

    learning_rate: float = 1e-3
    weight_decay: float = 0.01
    dropout: float = 0.0
    seed: int = 0
    replicas: int = 4
    sync_steps: int = 64
    max_epochs: int = 1
    max_seconds: float | None = None
    validate: bool = True
    patience: int = 3
    min_delta: float = 1e-3
    audit: bool = False

    def __post_init__(self) -> None:
        require(0 <= self.dropout < 1, "dropout must be at least 0 and below 1")
        for name in ("replicas", "sync_steps", "max_epochs", "patience"):
            require(getattr(self, name) > 0, f"{name} must be positive")


@dataclass(frozen=True)
class SearchSettings:
    """Top-k search and vector index settings. The configured method is used regardless of catalogue size.

    ``exact`` returns the exact top-k. ``cells`` scores the movies in the ``probes`` nearest cells. ``codes`` selects
    ``refine * top_k`` candidates from those cells using quantised codes, then re-ranks only those candidates. The
    defaults are 8 probes and a refine factor of 4 for up to 8 cells. Beyond that, they scale with the square root of
    the cell count to keep recall stable. By default, each candidate list also includes 32 extra candidates.
    """

    top_k: int = 20
    method: str = "cells"
    cells: int | None = None
    subspaces: int | None = None
    probes: int | None = None
    refine: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        require_choice("search method", self.method, SEARCH_METHODS)
        for name in ("top_k", "probes", "refine"):
            require(
                getattr(self, name) is None or getattr(self, name) > 0,
                f"{name} must be positive",
            )


@dataclass(frozen=True)
class Settings:
    """Complete model configuration, grouped into sections."""

    split: SplitSettings = SplitSettings()
    examples: ExampleSettings = ExampleSettings()
    encoder: EncoderSettings = EncoderSettings()
    loss: LossSettings = LossSettings()
    train: TrainSettings = TrainSettings()
    search: SearchSettings = SearchSettings()

    def updated(self, **overrides: dict) -> Settings:
        """Return a copy with per-section overrides applied, e.g. ``settings.updated(loss={"margin": 0.5})``."""
        for name in overrides:
            require_choice(
                "settings section", name, [section.name for section in fields(self)]
            )
        return replace(
            self,
            **{
                name: replace(getattr(self, name), **values)
                for name, values in overrides.items()
            },
        )

    def to_dict(self) -> dict:
        """Serialize to a dict that can be loaded with ``Settings().updated(**values)``."""
        values = asdict(self)
        del values["loss"]["custom"]
        return values


DEFAULTS = Settings()
