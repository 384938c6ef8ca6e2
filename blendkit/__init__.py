"""blendkit: Spark jobs for fuel-blend data.

Profiles blend tables, derives mixing-rule, interaction, statistical, entropy and
principal-component features, cleans and splits them reproducibly, trains out-of-fold
stacked regression ensembles per blend property with Spark ML, and scores new blends.
"""

from blendkit.schema import DEFAULT, BlendSchema

__all__ = ["BlendSchema", "DEFAULT"]
