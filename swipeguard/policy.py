"""Business rules for risk scoring, alerting and form validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_POINTS = 100
ALERT_WAIT_SECONDS = 30

# Countries allowed on the form: the home country, followed by the foreign ones.
HOME_COUNTRY = "US"
FOREIGN_COUNTRIES = ("GB", "NG", "RU", "CN", "BR", "IN", "MX", "JP", "DE", "AE")

# Transaction types allowed on the form, mapped to their merchant categories.
CATEGORIES_BY_TYPE = {
    "pos_purchase": ("grocery", "fuel", "pharmacy", "restaurant", "clothing"),
    "online_purchase": ("e-commerce", "digital_goods", "online_marketplace"),
    "subscription": ("streaming", "saas", "news", "fitness"),
    "high_value_retail": ("electronics", "jewelry", "luxury_goods", "appliances"),
    "atm_withdrawal": ("atm",),
    "international_purchase": ("travel", "duty_free", "foreign_retail", "hotel"),
}
CATEGORIES = tuple(
    category for categories in CATEGORIES_BY_TYPE.values() for category in categories
)

# Outcome shown to the cardholder for each alert severity.
OUTCOME_BY_SEVERITY = {"INFO": "accepted", "WARNING": "review", "CRITICAL": "blocked"}


@dataclass(frozen=True)
class Signal:
    """An additional scoring rule: a SQL condition and the points that it adds.

    The condition can reference the transaction's columns, ``home_device`` and ``device_age`` (seconds
    since the card first used the device).
    """

    name: str
    points: int
    condition: str


@dataclass(frozen=True)
class RiskPolicy:
    """Thresholds and weights for the scoring rules.

    Weights are integer points (one point is 0.01 of the score), so sums are exact and labels are never
    affected by floating-point error.
    """

    home_country: str = HOME_COUNTRY
    high_amount_from: float = 800.0
    atm_amount_from: float = 500.0
    high_amount_points: int = 40
    foreign_points: int = 30
    new_device_points: int = 20
    atm_points: int = 30
    medium_from: int = 30
    high_from: int = 70
    extra_signals: tuple[Signal, ...] = ()

    @property
    def needs_device_age(self) -> bool:
        return any(
            "device_age" in signal.condition.lower() for signal in self.extra_signals
        )


@dataclass(frozen=True)
class Response:
    """The alert severity and action for a risk label."""

    label: str
    severity: str
    action: str


@dataclass(frozen=True)
class AlertPolicy:
    """Maps risk labels to alert responses. Unmapped labels raise no alert."""

    responses: tuple[Response, ...] = (
        Response("LOW", "INFO", "LOG_ONLY"),
        Response("MEDIUM", "WARNING", "REVIEW_TRANSACTION"),
        Response("HIGH", "CRITICAL", "BLOCK_CARD"),
    )

    @property
    def labels(self) -> list[str]:
        return [response.label for response in self.responses]


@dataclass(frozen=True)
class FormChoices:
    """Allowed values for a submitted transaction."""

    min_amount: float = 0.01
    countries: tuple[str, ...] = (HOME_COUNTRY, *FOREIGN_COUNTRIES)
    categories: Mapping[str, tuple[str, ...]] = field(
        default_factory=CATEGORIES_BY_TYPE.copy
    )


DEFAULT_RISK_POLICY = RiskPolicy()
DEFAULT_ALERT_POLICY = AlertPolicy()
DEFAULT_FORM_CHOICES = FormChoices()
