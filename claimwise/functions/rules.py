"""Rule tables: processing-code classes, denial keyword rules and routing texts.

The code lists and keyword lists must stay exactly as written for results to
match the established definitions; owners and advisory texts are our wording.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing codes that count as a denial in the denial rate.
DENIAL_CODES = ["C", "D", "I", "L", "N", "O", "P", "Z"]
# Allowed code; with the denial codes it forms the comparable lines.
ALLOWED_CODES = ["A"]
BENEFITS_EXHAUSTED_CODES = ["B"]
ADMIN_CODES = ["M", "R"]
# Another payer is primary (MSP/COB) letters, then the twelve symbol codes.
MSP_LETTER_CODES = ["S", "Q", "T", "U", "V", "X", "Y"]
SYMBOL_CODES = ["!", "@", "#", "$", "*", "(", ")", "+", "<", ">", "%", "&"]
MSP_COB_CODES = MSP_LETTER_CODES + SYMBOL_CODES
# All 31 listed processing codes.
LISTED_CODES = (
    ALLOWED_CODES + DENIAL_CODES + BENEFITS_EXHAUSTED_CODES + ADMIN_CODES + MSP_COB_CODES
)

# Denial buckets: ordered keyword rules on lower-cased "group action code"; first match wins.
DENIAL_BUCKET_RULES = [
    ("AUTH_ELIG", ["auth", "precert", "elig", "coverage", "member"]),
    ("CODING_DOC", ["coding", "modifier", "dx", "icd", "cpt", "documentation", "medical record", "bundl"]),
    ("TIMELY_FILING", ["timely", "filing", "limit", "late"]),
    ("DUPLICATE", ["dup"]),
    ("CONTRACTUAL", ["contract", "noncovered", "non-covered", "write off"]),
]
DEFAULT_DENIAL_BUCKET = "OTHER_PROXY"
DENIAL_BUCKETS = [b for b, _ in DENIAL_BUCKET_RULES] + [DEFAULT_DENIAL_BUCKET]

# Preventability weight of each bucket.
BUCKET_WEIGHTS = {
    "AUTH_ELIG": 1.0,
    "CODING_DOC": 1.0,
    "TIMELY_FILING": 1.0,
    "DUPLICATE": 1.0,
    "CONTRACTUAL": 0.2,
    "OTHER_PROXY": 0.6,
}

# Owner team of each bucket.
BUCKET_OWNERS = {
    "AUTH_ELIG": "Eligibility/Auth team",
    "CODING_DOC": "Coding/CDI",
    "TIMELY_FILING": "Billing",
    "DUPLICATE": "Billing",
    "CONTRACTUAL": "Contracting/RCM lead",
    "OTHER_PROXY": "RCM analyst review",
}

BUCKET_NEXT_ACTIONS = {
    "AUTH_ELIG": "Confirm eligibility and authorization, then resubmit or appeal",
    "CODING_DOC": "Correct codes or modifiers and attach supporting documentation",
    "TIMELY_FILING": "Prove timely submission or escalate the filing exception",
    "DUPLICATE": "Match against the original claim and void the duplicate",
    "CONTRACTUAL": "Check the contract terms before any rework",
    "OTHER_PROXY": "Review the remittance and assign a specific root cause",
}

BUCKET_EVIDENCE = {
    "AUTH_ELIG": "Eligibility response; authorization number",
    "CODING_DOC": "Coded claim; clinical note excerpt",
    "TIMELY_FILING": "Submission receipt; payer filing limit",
    "DUPLICATE": "Original claim id; remittance of both claims",
    "CONTRACTUAL": "Contract clause; fee schedule line",
    "OTHER_PROXY": "Remittance advice; line history",
}

# Recovery queue wording differs from triage: it names the recovery step.
RECOVERY_ACTIONS = {
    "AUTH_ELIG": "Obtain retro authorization and appeal",
    "CODING_DOC": "Submit a corrected claim",
    "TIMELY_FILING": "File a timely-filing reconsideration",
    "DUPLICATE": "Void and rebill if the original was not paid",
    "CONTRACTUAL": "Dispute only where the contract supports it",
    "OTHER_PROXY": "Triage manually and route to a specialist",
}
RECOVERY_EVIDENCE = {
    "AUTH_ELIG": "Authorization record; appeal letter",
    "CODING_DOC": "Corrected claim form; documentation",
    "TIMELY_FILING": "Proof of original submission date",
    "DUPLICATE": "Payment history of the original claim",
    "CONTRACTUAL": "Contract terms and payment variance",
    "OTHER_PROXY": "Remittance advice; call reference",
}

# Prevention levers (three) and evidence items (two) per bucket.
PREVENTION_LEVERS = {
    "AUTH_ELIG": ("Real-time eligibility check at scheduling", "Authorization tracker before service", "Front-desk coverage script"),
    "CODING_DOC": ("Pre-bill coding edits", "Modifier and bundling guide", "Documentation prompts for providers"),
    "TIMELY_FILING": ("Daily unbilled-claims report", "Filing-limit alerts by payer", "Clearinghouse rejection follow-up"),
    "DUPLICATE": ("Duplicate check before submission", "Rebill workflow with void step", "Claim status inquiry before resubmitting"),
    "CONTRACTUAL": ("Contract terms loaded in billing system", "Expected-payment variance report", "Payer policy review cadence"),
    "OTHER_PROXY": ("Root-cause coding of remittance codes", "Weekly review of unclassified denials", "Expand the keyword rules"),
}
PREVENTION_EVIDENCE = {
    "AUTH_ELIG": ("Eligibility hit rate", "Authorization on file at service"),
    "CODING_DOC": ("Edit hit rate", "Coder query turnaround"),
    "TIMELY_FILING": ("Days from service to bill", "Late-filing denials per week"),
    "DUPLICATE": ("Duplicate rejections per week", "Rebill success rate"),
    "CONTRACTUAL": ("Variance dollars per payer", "Underpayment recoveries"),
    "OTHER_PROXY": ("Share of denials unclassified", "Reviewed denial count"),
}

# Root-cause action categories: ordered keyword rules on the pattern text.
ACTION_CATEGORY_RULES = [
    ("AUTH_REQUIRED", ["auth", "precert"]),
    ("ELIGIBILITY", ["elig", "coverage", "member"]),
    ("CODING_MODIFIER", ["coding", "modifier", "dx", "icd", "cpt"]),
    ("MEDICAL_RECORDS", ["medical", "record", "documentation", "op note"]),
    ("TIMELY_FILING", ["timely", "filing", "limit", "late"]),
    ("DUPLICATE", ["dup"]),
    ("CONTRACTUAL", ["contract", "noncovered", "non-covered", "write off", "allow"]),
]
DEFAULT_ACTION_CATEGORY = "OTHER_ACTION"
ACTION_CATEGORIES = [c for c, _ in ACTION_CATEGORY_RULES] + [DEFAULT_ACTION_CATEGORY]

# Owner team of each category, named as for the buckets so that a team's work adds up.
CATEGORY_OWNERS = {
    "AUTH_REQUIRED": "Eligibility/Auth team",
    "ELIGIBILITY": "Eligibility/Auth team",
    "CODING_MODIFIER": "Coding/CDI",
    "MEDICAL_RECORDS": "Coding/CDI",
    "TIMELY_FILING": "Billing",
    "DUPLICATE": "Billing",
    "CONTRACTUAL": "Contracting/RCM lead",
    "OTHER_ACTION": "RCM analyst review",
}
# Evidence checklist per category; items are separated by "; ".
CATEGORY_CHECKLISTS = {
    "AUTH_REQUIRED": "Authorization number; payer auth policy",
    "ELIGIBILITY": "Eligibility response; member id on file",
    "CODING_MODIFIER": "Coded claim; coding guideline cited",
    "MEDICAL_RECORDS": "Clinical note; record request log",
    "TIMELY_FILING": "Submission receipt; filing limit",
    "DUPLICATE": "Original claim id; submission history",
    "CONTRACTUAL": "Contract clause; fee schedule",
    "OTHER_ACTION": "Remittance advice; claim notes",
}
CATEGORY_FIXES = {
    "AUTH_REQUIRED": "Authorization check built into scheduling",
    "ELIGIBILITY": "Eligibility verification before every visit",
    "CODING_MODIFIER": "Pre-bill coding edits for frequent errors",
    "MEDICAL_RECORDS": "Documentation templates for high-denial services",
    "TIMELY_FILING": "Filing-limit alerts in the billing queue",
    "DUPLICATE": "Duplicate-claim guard before submission",
    "CONTRACTUAL": "Contract terms loaded for expected payment",
    "OTHER_ACTION": "Classify unexplained denials weekly",
}
CATEGORY_LEVERS = {
    "AUTH_REQUIRED": "Auth-required service list per payer",
    "ELIGIBILITY": "Batch eligibility runs two days ahead",
    "CODING_MODIFIER": "Coder education on top modifiers",
    "MEDICAL_RECORDS": "Record packets attached at submission",
    "TIMELY_FILING": "Work unbilled claims oldest first",
    "DUPLICATE": "Claim status check before rebilling",
    "CONTRACTUAL": "Variance review with payer relations",
    "OTHER_ACTION": "Analyst review of new denial text",
}
CATEGORY_KPIS = {
    "AUTH_REQUIRED": "Auth denials per 1,000 claims",
    "ELIGIBILITY": "Eligibility denial rate",
    "CODING_MODIFIER": "Coding denial rate",
    "MEDICAL_RECORDS": "Record-request turnaround days",
    "TIMELY_FILING": "Late-filing denial dollars",
    "DUPLICATE": "Duplicate rejection count",
    "CONTRACTUAL": "Underpayment dollars",
    "OTHER_ACTION": "Denials still without a named cause",
}


def first_match(text: Column, rules, default: str) -> Column:
    """Label of the first rule whose keywords occur as substrings of ``text``."""
    expr = None
    for label, words in rules:
        cond = reduce(lambda a, b: a | b, [text.contains(w) for w in words])
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def lookup(key: Column, table: dict, default=None) -> Column:
    """Map lookup of a small literal table; unknown keys give ``default``."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*pairs), key)
    return found if default is None else F.coalesce(found, F.lit(default))


def checklist_size(text: Column) -> Column:
    """Number of non-empty items in a "; "-separated checklist."""
    return F.size(F.filter(F.split(text, ";"), lambda s: F.length(F.trim(s)) > 0))
