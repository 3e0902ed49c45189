"""Column roles of an ICU stay panel.

A panel holds many stays (entities), each an ordered series of hourly lines.
Every operator in the package takes column names from a :class:`PanelSpec`, so
the same jobs run on any panel with an entity column, an order column and a
0/1 label; :data:`ICU` is the preset for the hourly sepsis charts.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The 14 measures the classifiers use (vitals first, then labs).
MODEL_MEASURES = (
    "HR", "O2Sat", "Temp", "SBP", "MAP", "Resp",
    "BUN", "Calcium", "Creatinine", "Glucose", "Magnesium", "Hct", "Hgb", "WBC",
)

# All 19 measures carried by the stay files, in file order.
ALL_MEASURES = (
    "HR", "O2Sat", "Temp", "SBP", "MAP", "DBP", "Resp", "EtCO2",
    "BUN", "Calcium", "Creatinine", "Glucose", "Lactate", "Magnesium",
    "Potassium", "Hct", "Hgb", "WBC", "Platelets",
)

# Stay-level columns that follow the measures in a stay file.
DEMOGRAPHICS = ("Age", "Gender", "HospAdmTime")

# The 24 numeric panel columns profiled by the exploration reports.
NUMERIC_COLUMNS = ALL_MEASURES + DEMOGRAPHICS + ("ICULOS", "SepsisLabel")

# Integer-typed file columns; every other numeric column is a double.
INTEGER_COLUMNS = ("Gender", "ICULOS", "SepsisLabel")

# Right-closed age bin edges: (0,18] -> 0, (18,30] -> 1, ..., (90,100] -> 5.
AGE_EDGES = (0.0, 18.0, 30.0, 50.0, 70.0, 90.0, 100.0)

# Left-closed length-of-stay bands (hours) used to slice evaluation.
STAY_BANDS = (("[0,30)", 0.0, 30.0), ("[30,55)", 30.0, 55.0), ("[55,400)", 55.0, 400.0))

# Left-closed bands of a z-scored vital used to slice evaluation.
ZSCORE_BANDS = (
    ("[-4,-1)", -4.0, -1.0),
    ("[-1,-0.1)", -1.0, -0.1),
    ("[-0.1,0.1)", -0.1, 0.1),
    ("[0.1,1)", 0.1, 1.0),
    ("[1,4)", 1.0, 4.0),
)


@dataclass(frozen=True)
class PanelSpec:
    """Names the roles of the panel columns.

    entity: stay id; order: the line position inside a stay; label: 0/1 outcome;
    measures: dynamic columns reduced by mean; static: columns reduced by max;
    cohort: keys of the cohort means used for imputation; tail: rows kept per
    stay for the snapshot.
    """

    entity: str = "patient_id"
    order: str = "line_no"
    label: str = "SepsisLabel"
    stay_length: str = "ICULOS"
    age: str = "Age"
    age_group: str = "age_group"
    gender: str = "Gender"
    measures: tuple[str, ...] = MODEL_MEASURES
    static: tuple[str, ...] = ("age_group", "Gender", "ICULOS", "SepsisLabel")
    cohort: tuple[str, ...] = ("age_group", "Gender")
    tail: int = 10
    age_edges: tuple[float, ...] = AGE_EDGES
    # Lines per block of the skew-safe ordered scans (see operators.ordered).
    block_lines: int = 4096
    extra: dict = field(default_factory=dict)

    def among(self, columns) -> PanelSpec:
        """This spec without the measures that ``columns`` lack."""
        return replace(self, measures=tuple(c for c in self.measures if c in columns))

    @property
    def prepared_columns(self) -> tuple[str, ...]:
        """Columns of a prepared (bucketed and filled) panel, in order."""
        return (
            (self.entity, self.order) + self.measures
            + (self.age, self.gender, self.stay_length, self.label, self.age_group)
        )

    @property
    def scaled_features(self) -> tuple[str, ...]:
        """Snapshot columns that are z-scored: the measure means and scaled stay length."""
        return self.measures + (f"{self.stay_length}_scaled",)

    @property
    def feature_order(self) -> tuple[str, ...]:
        """The fixed order of the model's feature vector."""
        return (self.age_group, self.gender) + self.scaled_features


ICU = PanelSpec()
