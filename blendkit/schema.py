"""Column naming of blend tables.

A blend row holds, for components i = 1..C, a fraction ``Component{i}_fraction`` and
properties ``Component{i}_Property{j}`` (j = 1..P), plus measured blend properties
``BlendProperty{j}`` as labels.  The counts are parameters; the defaults are the
five components, ten properties and ten labels of the fuel-blend files.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations


@dataclass(frozen=True)
class BlendSchema:
    components: int = 5
    properties: int = 10
    targets: int = 10
    key: str = "ID"

    def fraction(self, i: int) -> str:
        return f"Component{i}_fraction"

    def prop(self, i: int, j: int) -> str:
        return f"Component{i}_Property{j}"

    def target(self, j: int) -> str:
        return f"BlendProperty{j}"

    @property
    def component_ids(self) -> list[int]:
        return list(range(1, self.components + 1))

    @property
    def property_ids(self) -> list[int]:
        return list(range(1, self.properties + 1))

    @property
    def fraction_cols(self) -> list[str]:
        return [self.fraction(i) for i in self.component_ids]

    @property
    def property_cols(self) -> list[str]:
        """The component properties, ordered by component, then property."""
        return [self.prop(i, j) for i in self.component_ids for j in self.property_ids]

    @property
    def input_cols(self) -> list[str]:
        """Canonical model inputs: the fractions, then the properties."""
        return self.fraction_cols + self.property_cols

    @property
    def target_cols(self) -> list[str]:
        return [self.target(j) for j in range(1, self.targets + 1)]

    @property
    def pairs(self) -> list[tuple[int, int]]:
        return list(combinations(self.component_ids, 2))


DEFAULT = BlendSchema()
