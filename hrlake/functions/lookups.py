"""Business lookups: channel and stage aliases, departments, cities, pay bands.

These values define the cleaning rules, so they are stated here once, as plain
text, and every operator reads them from this module.  Aliases are matched after
lower-casing and trimming; each lower-cased canonical name is also its own alias.
"""

from __future__ import annotations

# Canonical recruiting channels, their category, and the raw aliases that map to them.
SOURCES: list[tuple[str, str, list[str]]] = [
    ("LinkedIn Organic", "Organic", ["linkedin", "linked in", "li", "linkedin jobs", "linkedin.com"]),
    ("LinkedIn Paid", "Paid", ["linkedin sponsored", "linkedin ads", "linkedin paid job"]),
    ("LinkedIn Recruiter", "Outbound", ["li recruiter", "linkedin inmail", "linkedin inmails"]),
    ("Employee Referral", "Referral", ["referral", "internal referral", "ee referral", "employee ref"]),
    ("Direct Application", "Organic", ["direct", "careers page", "company website", "careers site"]),
    ("Indeed", "Organic", ["indeed.com"]),
    ("Glassdoor", "Organic", ["glassdoor.com"]),
    ("Recruitment Agency", "Outbound", ["agency", "external recruiter", "headhunter"]),
    ("GitHub Sourcing", "Outbound", ["github"]),
    ("University Partnership", "Outbound", []),
]
OTHER_SOURCE = "Other"
OTHER_CATEGORY = "Other"

# The ranked hiring stages, in order (rank = position), with their raw aliases.
STAGES: list[tuple[str, list[str]]] = [
    ("Applied", []),
    ("Resume Screen", ["cv review", "resume review", "cv screen", "resume_screen"]),
    ("Recruiter Screen", ["phone screen", "phone_screen", "phone interview", "recruiter call", "recruiter_screen"]),
    ("Hiring Manager Screen", ["hm screen", "hm call", "hiring_manager_screen", "manager screen"]),
    ("Technical Assessment", ["tech assessment", "technical_assessment", "take home task", "coding challenge"]),
    ("Technical Interview", ["tech interview", "technical_interview", "live coding"]),
    ("Final Panel Interview", ["panel", "final panel", "final interview", "final_panel_interview"]),
    ("Reference Check", ["refs", "reference_check", "references"]),
    ("Offer", []),
    ("Offer Accepted", []),
    ("Hired", []),
]

# Departments: canonical (recruiting system) name, HR system name, finance plan name.
DEPARTMENTS: list[tuple[str, str, str]] = [
    ("Commercial", "Growth", "Sales & Marketing"),
    ("Data and Analytics", "Analytics", "Analytics"),
    ("Finance", "Finance", "Finance"),
    ("Legal and Compliance", "Legal", "HR & Legal"),
    ("Operations", "Operations", "Operations"),
    ("People", "HR", "HR & Legal"),
    ("Product", "Product", "Engineering & Product"),
    ("Technology", "Engineering", "Engineering & Product"),
]

# Finance plan department names and the canonical label each maps to; two are joint.
FINANCE_DEPARTMENTS: list[tuple[str, str]] = [
    ("Engineering & Product", "Technology / Product"),
    ("Analytics", "Data and Analytics"),
    ("Sales & Marketing", "Commercial"),
    ("Finance", "Finance"),
    ("HR & Legal", "People / Legal and Compliance"),
    ("Operations", "Operations"),
]
# Members of each joint finance label.
JOINT_DEPARTMENTS: dict[str, list[str]] = {
    "Technology / Product": ["Technology", "Product"],
    "People / Legal and Compliance": ["People", "Legal and Compliance"],
}

# City to country, used when an employee record has no country.
CITY_COUNTRY: list[tuple[str, str]] = [
    ("Vilnius", "Lithuania"),
    ("Kaunas", "Lithuania"),
    ("Warsaw", "Poland"),
    ("Krakow", "Poland"),
    ("Berlin", "Germany"),
    ("Amsterdam", "Netherlands"),
    ("London", "United Kingdom"),
    ("Tallinn", "Estonia"),
    ("Riga", "Latvia"),
    ("Kyiv", "Ukraine"),
]
REMOTE_CITIES = ["remote", "remote - europe", "remote-europe"]

# Job levels in seniority order.
JOB_LEVELS = ["ic1", "ic2", "ic3", "manager", "senior_manager", "director", "vp"]

# Termination reasons counted as voluntary and as involuntary exits.
VOLUNTARY_REASONS = ["voluntary_resignation"]
INVOLUNTARY_REASONS = ["involuntary_performance", "involuntary_restructuring"]

# Channels compared inside each department by the source-by-department report.
KEY_CHANNELS = ["Employee Referral", "LinkedIn Recruiter", "LinkedIn Organic", "Recruitment Agency"]

# Emergency heads approved outside the plan: (finance department, quarter, heads).
PLAN_ADJUSTMENTS: list[tuple[str, str, int]] = [("Engineering & Product", "Q2_2024", 7)]

# Annual pay bands by (country, level): low, high, currency.
PAY_BANDS: list[tuple[str, str, int, int, str]] = [
    ("Lithuania", "ic1", 22000, 34000, "EUR"),
    ("Lithuania", "ic2", 34000, 52000, "EUR"),
    ("Lithuania", "ic3", 52000, 78000, "EUR"),
    ("Lithuania", "manager", 68000, 95000, "EUR"),
    ("Lithuania", "senior_manager", 85000, 115000, "EUR"),
    ("Lithuania", "director", 105000, 145000, "EUR"),
    ("Lithuania", "vp", 135000, 185000, "EUR"),
    ("Poland", "ic1", 25000, 38000, "EUR"),
    ("Poland", "ic2", 38000, 58000, "EUR"),
    ("Poland", "ic3", 58000, 85000, "EUR"),
    ("Poland", "manager", 72000, 100000, "EUR"),
    ("Poland", "senior_manager", 88000, 118000, "EUR"),
    ("Poland", "director", 108000, 148000, "EUR"),
    ("Poland", "vp", 138000, 188000, "EUR"),
    ("Germany", "ic1", 46000, 62000, "EUR"),
    ("Germany", "ic2", 62000, 82000, "EUR"),
    ("Germany", "ic3", 82000, 112000, "EUR"),
    ("Germany", "manager", 92000, 128000, "EUR"),
    ("Germany", "senior_manager", 110000, 145000, "EUR"),
    ("Germany", "director", 130000, 170000, "EUR"),
    ("Germany", "vp", 160000, 210000, "EUR"),
    ("Netherlands", "ic1", 44000, 60000, "EUR"),
    ("Netherlands", "ic2", 60000, 80000, "EUR"),
    ("Netherlands", "ic3", 80000, 108000, "EUR"),
    ("Netherlands", "manager", 90000, 125000, "EUR"),
    ("Netherlands", "senior_manager", 108000, 142000, "EUR"),
    ("Netherlands", "director", 128000, 168000, "EUR"),
    ("Netherlands", "vp", 158000, 208000, "EUR"),
    ("United Kingdom", "ic1", 36000, 52000, "GBP"),
    ("United Kingdom", "ic2", 52000, 72000, "GBP"),
    ("United Kingdom", "ic3", 72000, 98000, "GBP"),
    ("United Kingdom", "manager", 88000, 120000, "GBP"),
    ("United Kingdom", "senior_manager", 105000, 140000, "GBP"),
    ("United Kingdom", "director", 125000, 165000, "GBP"),
    ("United Kingdom", "vp", 155000, 205000, "GBP"),
    ("Estonia", "ic1", 24000, 36000, "EUR"),
    ("Estonia", "ic2", 36000, 56000, "EUR"),
    ("Estonia", "ic3", 56000, 80000, "EUR"),
    ("Estonia", "manager", 68000, 95000, "EUR"),
    ("Estonia", "senior_manager", 85000, 115000, "EUR"),
    ("Estonia", "director", 105000, 140000, "EUR"),
    ("Estonia", "vp", 130000, 175000, "EUR"),
    ("Latvia", "ic1", 20000, 30000, "EUR"),
    ("Latvia", "ic2", 30000, 48000, "EUR"),
    ("Latvia", "ic3", 48000, 72000, "EUR"),
    ("Latvia", "manager", 62000, 88000, "EUR"),
    ("Latvia", "senior_manager", 80000, 108000, "EUR"),
    ("Latvia", "director", 100000, 135000, "EUR"),
    ("Latvia", "vp", 125000, 168000, "EUR"),
    ("Ukraine", "ic1", 18000, 28000, "EUR"),
    ("Ukraine", "ic2", 28000, 44000, "EUR"),
    ("Ukraine", "ic3", 44000, 68000, "EUR"),
    ("Ukraine", "manager", 58000, 82000, "EUR"),
    ("Ukraine", "senior_manager", 75000, 100000, "EUR"),
    ("Ukraine", "director", 92000, 125000, "EUR"),
    ("Ukraine", "vp", 118000, 158000, "EUR"),
]


def source_aliases() -> dict[str, str]:
    """Lower-cased alias (canonical names included) to canonical channel."""
    out: dict[str, str] = {}
    for name, _category, aliases in SOURCES:
        out[name.lower()] = name
        for alias in aliases:
            out[alias] = name
    return out


def source_categories() -> dict[str, str]:
    """Canonical channel (and Other) to its category."""
    out = {name: category for name, category, _ in SOURCES}
    out[OTHER_SOURCE] = OTHER_CATEGORY
    return out


def stage_aliases() -> dict[str, str]:
    """Lower-cased alias (canonical names included) to canonical stage."""
    out: dict[str, str] = {}
    for name, aliases in STAGES:
        out[name.lower()] = name
        for alias in aliases:
            out[alias] = name
    return out


def stage_ranks() -> dict[str, int]:
    return {name: rank for rank, (name, _aliases) in enumerate(STAGES)}


def stage_names() -> list[str]:
    return [name for name, _ in STAGES]


def hris_to_canonical() -> dict[str, str]:
    """Lower-cased HR department name to canonical department."""
    return {hris.lower(): canonical for canonical, hris, _fin in DEPARTMENTS}


def finance_to_canonical() -> dict[str, str]:
    """Lower-cased finance department name to canonical (possibly joint) label."""
    return {fin.lower(): label for fin, label in FINANCE_DEPARTMENTS}


def canonical_to_finance() -> dict[str, str]:
    return {canonical: fin for canonical, _hris, fin in DEPARTMENTS}


def department_keys() -> dict[str, int]:
    """Canonical department to its surrogate key: rank in alphabetical order."""
    return {name: i + 1 for i, name in enumerate(sorted(d[0] for d in DEPARTMENTS))}


def source_keys() -> dict[str, int]:
    """Canonical channel (Other included) to its key: rank in alphabetical order."""
    names = sorted([s[0] for s in SOURCES] + [OTHER_SOURCE])
    return {name: i + 1 for i, name in enumerate(names)}


def city_countries() -> dict[str, str]:
    return {city.lower(): country for city, country in CITY_COUNTRY}
