"""Training losses re-expressed as per-row Column expressions and group means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from atelier.functions.arrays import log_softmax_terms, softplus_bce


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoothed_cross_entropy(logits, label, smoothing: float = 0.1) -> Column:
    """Row loss ``-(1-e) log p[y] - (e/K) sum_k log p[k]`` with p the softmax of the logits.

    Written as ``lse - (1-e) x[y] - (e/K) sum(x)``, stable through the max shift.
    """
    x = _col(logits)
    _, lse = log_softmax_terms(x)
    k = F.size(x).cast("double")
    total = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    x_y = F.get(x, _col(label)).cast("double")
    return lse - F.lit(1.0 - smoothing) * x_y - F.try_divide(F.lit(smoothing), k) * total


def binary_cross_entropy(logit, target) -> Column:
    """Row loss of a logit against a 0/1 target."""
    return softplus_bce(logit, target)


def mask_targets(mask) -> Column:
    """1.0 where a mask byte over 255 exceeds 0.5 (a byte of 128 or more), else 0.0."""
    n = F.length(_col(mask))
    values = F.transform(F.sequence(F.lit(1), n), lambda i: F.when(F.substring(_col(mask), i, 1) >= F.lit(b"\x80"), F.lit(1.0))
                         .otherwise(F.lit(0.0)).cast("float"))
    return F.when(n > 0, values).otherwise(F.array().cast("array<float>"))


def pixel_bce_sum(logits, targets) -> Column:
    """Sum over pixels of the binary cross-entropy of logits against targets."""
    terms = F.zip_with(_col(logits), _col(targets),
                       lambda x, t: F.greatest(x.cast("double"), F.lit(0.0)) - x.cast("double") * t.cast("double")
                       + F.log1p(F.exp(-F.abs(x.cast("double")))))
    return F.aggregate(terms, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def dice(logits, targets, eps: float = 1e-6) -> Column:
    """Per-image Dice coefficient ``2 sum(p t) / (sum(p) + sum(t) + eps)`` with p the sigmoid."""
    x, t = _col(logits), _col(targets)
    p = F.transform(x, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v.cast("double"))))
    inter = F.aggregate(F.zip_with(p, t, lambda a, b: a * b.cast("double")), F.lit(0.0),
                        lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))
    sp = F.aggregate(p, F.lit(0.0), lambda acc, v: acc + v)
    st = F.aggregate(t, F.lit(0.0), lambda acc, v: acc + v.cast("double"))
    return F.lit(2.0) * inter / (sp + st + F.lit(eps))
