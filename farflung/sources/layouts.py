"""Record layouts for shop transactions ("facts") and network connections."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

LABEL = "label"


@dataclass(frozen=True)
class Layout:
    """Schema of a headerless text file: ordered field names, SQL types and delimiters.

    Each line is split on the first delimiter in ``separators`` that it contains.
    """

    types: Mapping[str, str]
    separators: str = ","

    @property
    def columns(self) -> tuple[str, ...]:
        """All column names."""
        return tuple(self.types)

    @property
    def features(self) -> tuple[str, ...]:
        """All column names except the label, which is never used for fitting."""
        return tuple(name for name in self.types if name != LABEL)

    @property
    def numeric(self) -> tuple[str, ...]:
        """Numeric feature names."""
        return tuple(name for name in self.features if self.types[name] != "string")

    @property
    def categorical(self) -> tuple[str, ...]:
        """Categorical (string) feature names."""
        return tuple(name for name in self.features if self.types[name] == "string")


# Fields of a transaction file: week, date, product, shop, type, quantity, amount and audit label.
FACTS = Layout(
    {
        "wk_id": "int",
        "trans_dt": "int",
        "fcc_cd": "bigint",
        "shop_cd": "bigint",
        "trans_typ_nbr": "int",
        "trans_qty": "int",
        "trans_amt": "double",
        "label": "int",
    },
    separators=";,",
)

# Label value for transactions that an audit found to be incorrectly booked.
WRONG_BOOKING = 0

# Fields of a network capture file. The label is the attack name or "normal.".
CONNECTIONS = Layout(
    {
        "duration": "int",
        "protocol_type": "string",
        "service": "string",
        "flag": "string",
        "src_bytes": "bigint",
        "dst_bytes": "bigint",
        "land": "int",
        "wrong_fragment": "int",
        "urgent": "int",
        "hot": "int",
        "num_failed_logins": "int",
        "logged_in": "int",
        "num_compromised": "int",
        "root_shell": "int",
        "su_attempted": "int",
        "num_root": "int",
        "num_file_creations": "int",
        "num_shells": "int",
        "num_access_files": "int",
        "num_outbound_cmds": "int",
        "is_host_login": "int",
        "is_guest_login": "int",
        "conn_count": "int",
        "srv_count": "int",
        "serror_rate": "double",
        "srv_serror_rate": "double",
        "rerror_rate": "double",
        "srv_rerror_rate": "double",
        "same_srv_rate": "double",
        "diff_srv_rate": "double",
        "srv_diff_host_rate": "double",
        "dst_host_count": "int",
        "dst_host_srv_count": "int",
        "dst_host_same_srv_rate": "double",
        "dst_host_diff_srv_rate": "double",
        "dst_host_same_src_port_rate": "double",
        "dst_host_srv_diff_host_rate": "double",
        "dst_host_serror_rate": "double",
        "dst_host_srv_serror_rate": "double",
        "dst_host_rerror_rate": "double",
        "dst_host_srv_rerror_rate": "double",
        "label": "string",
    }
)
