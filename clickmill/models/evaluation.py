"""Model evaluation results on held-out data."""

import logging
from typing import NamedTuple

log = logging.getLogger(__name__)


class BaselineComparison(NamedTuple):
    """An evaluation metric for a model and its baseline."""

    measure: str
    model: float | None
    baseline: float | None

    def report(self) -> None:
        log.info("%s: model %s, baseline %s", *self)
