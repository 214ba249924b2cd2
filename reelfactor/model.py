"""Matrix factorisation model, its hyperparameters and the default search grid."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# Default search grid: six ranks and nine evenly spaced regularisation values up to 0.05.
GRID_RANKS = tuple(range(4, 15, 2))
GRID_REGS = tuple(round(step / 180, 8) for step in range(1, 10))

# The iteration counts at which convergence is measured.
ITERATION_COUNTS = tuple(range(10, 25, 2))


@dataclass(frozen=True)
class Setting:
    """Hyperparameters for one ALS model.

    ``als_rank`` is the number of latent factors. Each vector's squared L2 norm is penalised by
    ``reg`` times its number of rated pairs. ``seed`` only affects the random initialisation.
    """

    als_rank: int
    reg: float
    iterations: int = 10
    seed: int = 5

    def __post_init__(self) -> None:
        if not (self.als_rank > 0 and self.reg > 0 and self.iterations > 0):
            raise ValueError(f"rank, reg and iterations must be positive: {self}")

    def neighbourhood(self) -> list["Setting"]:
        """Return this setting and its neighbours: rank +/- 2, reg halved or doubled, or both."""
        ranks = [
            self.als_rank + step for step in (-2, 0, 2) if self.als_rank + step > 0
        ]
        regs = [self.reg * factor for factor in (0.5, 1, 2)]
        return [replace(self, als_rank=rank, reg=reg) for rank in ranks for reg in regs]


BEST_SETTING = Setting(als_rank=14, reg=0.05)
CONVERGENCE_SETTING = Setting(als_rank=12, reg=0.1, iterations=ITERATION_COUNTS[-1])


def standard_grid(
    iterations: int = Setting.iterations, seed: int = Setting.seed
) -> list[Setting]:
    """Return the 54 settings of the default grid, in ascending order of rank and then reg."""
    return [
        Setting(rank, reg, iterations, seed) for rank in GRID_RANKS for reg in GRID_REGS
    ]


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor vectors whose dot product predicts a rating.

    ``users`` has one row per ``user_id`` and ``movies`` one per ``movie_id``. In both, ``features``
    holds ``rank`` finite values. ``reg`` is the regularisation parameter used in training.
    """

    users: DataFrame
    movies: DataFrame
    rank: int
    reg: float = BEST_SETTING.reg

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Return a copy of the model with the user factors replaced."""
        return replace(self, users=users)
