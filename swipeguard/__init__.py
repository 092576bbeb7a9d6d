"""Card-transaction risk scoring, alerting, storage and fraud analytics on Apache Spark."""

from swipeguard.policy import AlertPolicy, FormChoices, Response, RiskPolicy, Signal

__all__ = ["AlertPolicy", "FormChoices", "Response", "RiskPolicy", "Signal"]
