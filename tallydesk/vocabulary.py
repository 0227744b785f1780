"""Help desk business definitions: accepted column values, display labels and KPI thresholds."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

ISSUE_TYPES = ("IT Request", "IT Error")
REQUEST_CATEGORIES = ("System", "Hardware", "Login Access", "Software")
RATINGS = (1, 2, 3, 4, 5)
EMAIL_DOMAIN = "example.com"

# Priority and severity values have the format "<level> - <label>". Level 0 means the ticket is untriaged.
LEVEL_SEPARATOR = " - "
UNTRIAGED_LEVEL = 0

# Severity lookups: raw labels as spelled in the source sheet, spelling corrections and business tiers.
SEVERITY_LABELS = {0: "Unclasified", 1: "Minor", 2: "Normal", 3: "Mayor", 4: "Urgent"}
SEVERITY_LABEL_CORRECTIONS = {"Unclasified": "Unclassified", "Mayor": "Major"}
SEVERITY_TIERS = {0: "Unknown", 1: "Low", 2: "Medium", 3: "High", 4: "Critical"}

# Priority: the same three lookups, plus the P-code of each level (P1 is the highest priority).
PRIORITY_LABELS = {0: "Unassiged", 1: "Low", 2: "Mid", 3: "High"}
PRIORITY_LABEL_CORRECTIONS = {"Unassiged": "Unassigned", "Mid": "Medium"}
PRIORITY_TIERS = {0: "Unassigned", 1: "Low", 2: "Medium", 3: "High"}
PRIORITY_CODES = {0: "P4", 1: "P3", 2: "P2", 3: "P1"}

SLA_TARGET_DAYS = 3
FIRST_WEEK_DAYS = 7


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds used to classify tickets for KPI counts. Days are calendar days.

    `sla_days_by_severity` overrides the default `sla_target_days` for specific severity levels.
    `sla_policy` names the policy that these targets come from, if any.
    """

    sla_target_days: int = SLA_TARGET_DAYS
    first_week_days: int = FIRST_WEEK_DAYS
    promoter_min_rating: int = 4
    detractor_max_rating: int = 2
    sla_days_by_severity: Mapping[int, int] = field(default_factory=dict, hash=False)
    sla_policy: str | None = field(default=None, compare=False)

    def to_json(self) -> str:
        """Serialize to JSON so that a job can record its active thresholds."""
        return json.dumps(
            vars(self) | {"sla_days_by_severity": dict(self.sla_days_by_severity)},
            sort_keys=True,
        )

    @classmethod
    def from_json(cls, text: str) -> "Thresholds":
        """Deserialize thresholds from the output of `to_json`."""
        values = json.loads(text)
        targets = {
            int(level): days
            for level, days in values.pop("sla_days_by_severity").items()
        }
        return cls(**values, sla_days_by_severity=targets)


DEFAULT_THRESHOLDS = Thresholds()


def format_level_labels(labels: Mapping[int, str]) -> tuple[str, ...]:
    """Format each entry as "<level> - <label>", matching the source sheet."""
    return tuple(f"{level}{LEVEL_SEPARATOR}{label}" for level, label in labels.items())
