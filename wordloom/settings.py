"""Shared settings and defaults for windowing, training and generation."""

from dataclasses import dataclass

HIDDEN_UNITS = 100

# Multiplier for the positional encoding exponent; "standard" follows Vaswani et al. (2017).
ENCODING_VARIANTS = {"doubled": 2.0, "standard": 1.0}


def _require_positive(settings: object, *names: str) -> None:
    for name in names:
        value = getattr(settings, name)
        if value <= 0:
            raise ValueError(f"{name} must be positive, not {value}")


@dataclass(frozen=True)
class WindowShape:
    """Settings for splitting token sequences into windows and encoding them.

    Attributes:
        size: Number of tokens per window.
        dim: Number of dimensions kept from each vector, which is also the network's input width.
        step: Window stride. Windows start at multiples of this value.
        variant: Positional encoding variant, a key of ``ENCODING_VARIANTS``.
    """

    size: int = 10
    dim: int = 50
    step: int = 1
    variant: str = "doubled"

    def __post_init__(self) -> None:
        _require_positive(self, "size", "dim", "step")
        if self.variant not in ENCODING_VARIANTS:
            raise ValueError(f"variant must be one of {list(ENCODING_VARIANTS)}")


@dataclass(frozen=True)
class Schedule:
    """Hyperparameters for training with parameter averaging.

    A worker is a model replica, not an executor. Each task trains multiple replicas sequentially,
    so cluster size affects the trained weights only through floating-point rounding.

    Attributes:
        batch_size: Number of examples per Adam step on each worker.
        local_steps: Number of Adam steps each worker takes before parameters are averaged.
        n_workers: Number of replicas averaged per training round, which also caps the cores used.
            More workers make an epoch faster but give it fewer optimizer steps; on a large
            cluster, increase this together with ``local_steps``. It never depends on the data.
        learning_rate: Adam learning rate.
        seed: Random seed for weight initialization and example order.
        shuffle: Whether to shuffle examples instead of using corpus order.
        skip_unscored: Whether to skip batches with no scored labels and exclude workers that took
            no step from the average. If false, these batches take a step with a zero gradient.
    """

    batch_size: int = 32
    local_steps: int = 1
    n_workers: int = 16
    learning_rate: float = 0.001
    seed: int = 0
    shuffle: bool = True
    skip_unscored: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self, "batch_size", "local_steps", "n_workers", "learning_rate"
        )

    @property
    def examples_per_worker(self) -> int:
        """Number of examples each worker processes per training round."""
        return self.batch_size * self.local_steps


# Averaging every 32 steps doubles the optimizer steps per epoch with 1/16 of the Spark jobs.
# Single-epoch training works best with a higher learning rate than Adam's default.
LOCAL_STEPS = Schedule(local_steps=32, n_workers=8, learning_rate=0.01)


@dataclass(frozen=True)
class Decoding:
    """Stopping criteria for generation: end after a stop word or ``max_words`` new words."""

    max_words: int = 10
    stop_words: tuple[str, ...] = (".", "END")

    def __post_init__(self) -> None:
        if self.max_words < 0:
            raise ValueError(f"max_words must not be negative, not {self.max_words}")
