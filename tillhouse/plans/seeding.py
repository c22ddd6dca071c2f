"""Load seeds (manually maintained reference data) into the warehouse."""

from __future__ import annotations

from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.declared import CHECKS
from tillhouse.quality.suite import assert_checks_pass
from tillhouse.sources.landing import Landing
from tillhouse.sources.seeds import SEEDS


def load_seeds(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the ``country_codes`` and ``tax_rates`` seed tables from files in ``folder``, typically CSV.

    Raises ``QualityError`` and leaves both tables unchanged if a code is duplicated, or if a code
    or rate is missing.
    """
    seeds = {name: Landing(warehouse.spark, folder).read(name) for name in SEEDS}
    assert_checks_pass(seeds, [check for check in CHECKS if check.model in SEEDS])
    for name, df in seeds.items():
        warehouse.table(name).replace(df)
