"""Reference SQL queries for the jobs in ``submissions``."""

from swipeguard.plans import shared_sql as sql
from swipeguard.policy import DEFAULT_FORM_CHOICES as FORM

_TYPE_CATEGORY_PAIRS = [
    f"{kind}/{category}"
    for kind, categories in FORM.categories.items()
    for category in categories
]
_ERRORS = f"""concat_ws(',',
    if(isfinite(amount) AND amount >= 0.01, NULL, 'amount'),
    if(transaction_type IN {list(FORM.categories)}, NULL, 'transaction_type'),
    if(transaction_type || '/' || merchant_category IN {_TYPE_CATEGORY_PAIRS}, NULL, 'merchant_category'),
    if(country IN {FORM.countries}, NULL, 'country'),
    if(card_id IN (SELECT card_id FROM card_registry), NULL, 'card_id'),
    if(device_id IN (SELECT device_id FROM device_registry), NULL, 'device_id'))"""
_VALID_SUBMISSIONS = f"(SELECT DISTINCT * FROM form_submissions WHERE {_ERRORS} = '')"

VALIDATE_TRANSACTIONS = f"""
    SELECT event_id, errors = '' AS is_valid, errors
    FROM (SELECT DISTINCT event_id, {_ERRORS} AS errors FROM card_transactions)"""

SUBMIT_TRANSACTIONS = f"""
    SELECT submission_id, {sql.derived_id("ui", "submission_id::VARCHAR")} AS event_id, card_id AS msg_key,
           submitted_at AS transaction_timestamp, card_id, transaction_type, merchant_category, amount, country,
           device_id, 'ui' AS source
    FROM {_VALID_SUBMISSIONS}"""

SUBMISSION_OUTCOMES = f"""
    WITH answered AS (
        SELECT submission_id, {sql.SEVERITY} AS severity, {sql.ACTION} AS action, risk_score, reasons
        FROM {sql.scored(sql.with_first_device(_VALID_SUBMISSIONS, "submitted_at, submission_id"))})
    SELECT DISTINCT submission_id, card_id, if(severity IS NULL, 'invalid', {sql.OUTCOME}) AS outcome,
           severity, action, risk_score, reasons
    FROM form_submissions LEFT JOIN answered USING (submission_id)"""
