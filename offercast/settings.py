"""Configuration for labels, features and dataset splits."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. A fitted model stores the settings it was trained with.

    Attributes:
        as_of: The reference date for computing membership tenure.
        placeholder_age: The sentinel age recorded for customers without demographics.
        holdout_hour: The send hour of the offer wave held out for testing.
        validation_share: The fraction of modelling rows reserved for validation.
        folds: The number of cross-validation folds.
        seed: The random seed for the split, fold assignment and random forests.
        strict_history: Compute ``prev_resp`` from earlier receipts only during training, to
            match scoring. The default flag, "more than one response so far", includes the
            receipt's own label (target leakage).
        spend_before: If set, spend features exclude transactions at or after this hour.
        scale_on_train: Fit the scaler on the training set only, excluding validation rows.
    """

    as_of: date = field(default_factory=date.today)
    placeholder_age: int = 118
    holdout_hour: int = 576
    validation_share: float = 0.33
    folds: int = 5
    seed: int = 42
    strict_history: bool = False
    spend_before: int | None = None
    scale_on_train: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.validation_share < 1:
            raise ValueError(
                f"validation_share must be in [0, 1), got {self.validation_share}"
            )
        if self.folds < 2:
            raise ValueError(f"folds must be at least 2, got {self.folds}")

    def to_dict(self) -> dict:
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_dict(cls, data: dict) -> Settings:
        return cls(**{**data, "as_of": date.fromisoformat(data["as_of"])})
