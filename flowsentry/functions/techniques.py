"""Mapping from attack classes to MITRE ATT&CK techniques."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower, when

from flowsentry.functions.labels import BENIGN


class Technique(NamedTuple):
    """An entry in the ATT&CK catalogue."""

    technique_id: str
    technique_name: str
    tactic: str

    @property
    def url(self) -> str:
        """The URL of the technique's ATT&CK page."""
        return f"https://attack.mitre.org/techniques/{self.technique_id.replace('.', '/')}/"


# ATT&CK id, technique and tactic by attack class. Order matters: lookups use the first match.
TECHNIQUES = {
    "DDoS": Technique("T1498", "Network Denial of Service", "Impact"),
    "PortScan": Technique("T1046", "Network Service Discovery", "Discovery"),
    "Bot": Technique("T1071", "Application Layer Protocol", "Command and Control"),
    "FTP-Patator": Technique("T1110", "Brute Force", "Credential Access"),
    "SSH-Patator": Technique("T1110.001", "Password Guessing", "Credential Access"),
    "Web Attack": Technique(
        "T1190", "Exploit Public-Facing Application", "Initial Access"
    ),
    "Infiltration": Technique("T1078", "Valid Accounts", "Defense Evasion"),
    "Heartbleed": Technique("T1557", "Adversary-in-the-Middle", "Credential Access"),
}

# Description of each technique's network impact, keyed by ATT&CK id.
DESCRIPTIONS = {
    "T1498": "So much traffic is sent that real users can no longer reach a service.",
    "T1046": "Hosts and ports are tried in turn to learn which services could be attacked.",
    "T1071": "An infected machine takes orders in traffic that looks like ordinary web use.",
    "T1110": "Logins are tried automatically and in bulk until one is accepted.",
    "T1110.001": "Likely passwords are tried against an account without knowing any credential.",
    "T1190": "Crafted input abuses a flaw in an application that is reachable from outside.",
    "T1078": "An intruder moves about under a genuine account and so passes for its owner.",
    "T1557": "Secrets are taken from a connection that both of its ends believe to be private.",
}


def lookup_technique(class_name: Column) -> Column:
    """Return the technique for the first attack class contained in ``class_name``, ignoring case.

    The result is a struct of ``technique_id``, ``technique_name``, ``tactic`` and
    ``technique_url``, or null. The catalogue is inlined in the expression to avoid a join.
    """
    lowercase_name = lower(class_name)
    lookup = when(
        class_name == BENIGN, None
    )  # Skips the substring checks for most rows.
    for attack, technique in TECHNIQUES.items():
        fields = technique._asdict() | {"technique_url": technique.url}
        fields_sql = ", ".join(
            f"'{value}' AS {field}" for field, value in fields.items()
        )
        lookup = lookup.when(
            lowercase_name.contains(attack.lower()), expr(f"struct({fields_sql})")
        )
    return lookup


def technique_match_type(class_name: Column) -> Column:
    """Return the technique match type: ``benign``, ``exact``, ``partial`` or ``unmapped``."""
    return (
        when(class_name == BENIGN, "benign")
        .when(class_name.isin(*TECHNIQUES), "exact")
        .when(lookup_technique(class_name).isNotNull(), "partial")
        .otherwise("unmapped")
    )
