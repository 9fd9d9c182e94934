"""Candidate profiles: quality, rarity and function filters used together.

A profile is configuration, not code: which FILTER values pass, the strict
upper limit of each population-frequency column, and the functional-class
rule (an allow list, a whole-value deny list or a whole-word deny list).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Functional classes a candidate may have (compared as whole values).
FUNCTIONAL_ALLOW = ("exonic", "splicing", "UTR5", "ncRNA_exonic", "ncRNA_splicing")
# Functional classes that mark a non-coding variant (the deny list).
FUNCTIONAL_DENY = ("upstream", "downstream", "intergenic", "intronic", "UTR3", "UTR5",
                   "ncRNA_exonic", "ncRNA_intronic", "ncRNA_splicing", "ncRNA_UTR3",
                   "ncRNA_UTR5")
# Functional classes of splice-region candidates.
SPLICE_CLASSES = ("splicing", "intronic")

# Strict frequency limits of the hg38 profile, by report column.
HG38_LIMITS = {
    "esp6500siv2_all": 0.005,
    "g1000_2015aug_all": 0.005,
    "exac03": 0.0001,
    "gnomad211_exome": 0.0001,
    "gnomad312_genome": 0.0001,
    "gnomad30_genome": 0.0001,
}
# Strict frequency limits of the case/control hg38 profile.
CASE_CONTROL_HG38_LIMITS = {
    "esp6500siv2_all": 0.005,
    "g1000_2015aug_all": 0.005,
    "exac03": 0.001,
    "gnomad211_exome": 0.001,
    "gnomad312_genome": 0.001,
}

ALLOW, DENY, DENY_WORDS = "allow", "deny", "deny_words"


@dataclass(frozen=True)
class Profile:
    name: str
    limits: dict[str, float]
    function_rule: str = ALLOW
    pass_values: tuple[str, ...] = ("PASS", ".")
    check_filter: bool = True
    allow_terms: tuple[str, ...] = FUNCTIONAL_ALLOW
    deny_terms: tuple[str, ...] = FUNCTIONAL_DENY
    func_col: str = "func"
    filter_col: str = "filter"
    extra: dict = field(default_factory=dict)


HG38 = Profile("hg38", HG38_LIMITS, ALLOW)
COUPLE = Profile("couple", HG38_LIMITS, DENY)
CASE_CONTROL_HG38 = Profile("case_control_hg38", CASE_CONTROL_HG38_LIMITS, DENY_WORDS,
                            check_filter=False)
# Strict frequency limits of the twin profile, mapped onto the hg38 report columns.
TWIN_LIMITS = {
    "esp6500siv2_all": 0.005,
    "g1000_2015aug_all": 0.005,
    "exac03": 0.001,
    "gnomad211_exome": 0.001,
    "gnomad312_genome": 0.001,
}
TWIN = Profile("twin", TWIN_LIMITS, DENY_WORDS, pass_values=("PASS",))


# Strict frequency limits that all profiles of the older genome build share.
HG19_LIMITS = {"esp6500siv2_all": 0.005, "g1000_2014oct_all": 0.005, "uk10k_af_all": 0.005}
FAMILY_HG19 = Profile("family_hg19", HG19_LIMITS | {
    "exac_r01_filtered": 0.0001, "exac03": 0.0001, "gnomad211_exome": 0.0001, "gnomad211_genome": 0.0001}, DENY)
TWIN_HG19 = Profile("twin_hg19", HG19_LIMITS | {
    "wellderly_af": 0.01, "exac_r01_filtered": 0.001, "exac03": 0.001, "gnomad211_exome": 0.001,
    "gnomad211_genome": 0.001}, DENY_WORDS, pass_values=("PASS",))
CASE_CONTROL_HG19 = Profile("case_control_hg19", HG19_LIMITS | {"wellderly_af": 0.01, "exac_r01_filtered": 0.001},
                            DENY_WORDS, check_filter=False)
