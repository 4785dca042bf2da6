"""Table layouts for each export folder."""

from hopweave.domains.clinic.dictionaries import CLINIC_TABLES
from hopweave.domains.cloud.inventory import CLOUD_TABLES
from hopweave.domains.drugs.tables import DRUG_TABLES
from hopweave.domains.network.topology import NETWORK_TABLES
from hopweave.domains.news.bridges import QUESTION_TABLES
from hopweave.domains.shop.tables import SHOP_TABLES
from hopweave.domains.telecom.customers import TELECOM_TABLES

EXPORT_LAYOUTS = {
    "clinic": CLINIC_TABLES,
    "cloud": CLOUD_TABLES,
    "drug": DRUG_TABLES,
    "network": NETWORK_TABLES,
    "qa": QUESTION_TABLES,
    "shop": SHOP_TABLES,
    "telecom": TELECOM_TABLES,
}
