"""Mixing features of many blends at once, as one matrix for linear models.

The same rules as the column expressions in :mod:`blendkit.functions.blend`, over NumPy
arrays: linear models need whole matrices, and a search over recipes evaluates thousands of
blends per row.
"""

from __future__ import annotations

import numpy as np

from blendkit.functions.cleaning import CLAMP_FLOOR
from blendkit.schema import DEFAULT, BlendSchema


def mixing_feature_names(s: BlendSchema = DEFAULT) -> list[str]:
    """Columns of :func:`mixing_features`."""
    names = [f"{rule}_P{j}" for rule in ("LinMix", "GeoMix", "HarmMix") for j in s.property_ids]
    names += [f"Interaction_{a}_{b}" for a, b in s.pairs]
    return names + [f"WeightedPropDiff_{a}_{b}_P{j}" for a, b in s.pairs for j in s.property_ids]


def shares(fractions: np.ndarray) -> np.ndarray:
    """Fractions divided by their sum, if that is positive."""
    total = fractions.sum(axis=-1, keepdims=True)
    return fractions / np.where(total > 0, total, 1.0)


def mixing_features(fractions: np.ndarray, properties: np.ndarray, s: BlendSchema = DEFAULT) -> np.ndarray:
    """Mixes, interactions and weighted differences: ``(..., 140)`` for five components and ten properties.

    ``fractions`` is ``(..., components)`` and ``properties`` ``(..., components, properties)``; leading
    dimensions broadcast.  What is not finite becomes 0.
    """
    f = fractions[..., None]
    with np.errstate(all="ignore"):
        positive = np.maximum(properties, CLAMP_FLOOR)
        blocks = [(f * properties).sum(-2), np.exp((f * np.log(positive)).sum(-2)), 1 / np.maximum((f / positive).sum(-2), CLAMP_FLOOR)]
        a, b = np.array(s.pairs).T - 1
        both = fractions[..., a] * fractions[..., b]
        apart = both[..., None] * np.abs(properties[..., a, :] - properties[..., b, :])
    blocks += [both, apart.reshape(*apart.shape[:-2], -1)]
    shape = np.broadcast_shapes(*(x.shape[:-1] for x in blocks))
    out = np.concatenate([np.broadcast_to(x, shape + x.shape[-1:]) for x in blocks], axis=-1)
    return np.where(np.isfinite(out), out, 0.0)
