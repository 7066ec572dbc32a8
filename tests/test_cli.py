"""The command line runs a refresh, then jobs over the tables it stored."""

import os

from ledgerline.__main__ import main
from ledgerline.plans import loads as L

from tables import data_dir


def test_refresh_then_job(spark, scratch_dir, capsys):
    source = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "wh")
    try:
        main(["refresh", "--source", source, "--warehouse", root])
        assert "fact_sales" in capsys.readouterr().out
        warehouse = L.warehouse_for(spark, source)
        assert warehouse.root.startswith(root) or warehouse.root.startswith("file:" + root)
        version = warehouse.current("gold", "fact_sales", refresh=True).version
        main(["job", "check_product_cost", "--source", source, "--warehouse", root])
        assert "prd_cost" in capsys.readouterr().out
        report = os.path.join(scratch_dir, "codes")
        main(["job", "profile_customer_code_pairs", "--source", source, "--warehouse", root, "--output", report])
        assert spark.read.parquet(report).agg({"customers": "sum"}).first()[0] == warehouse.current("silver", "crm_cust_info").rows
        # The job read the stored tables instead of rebuilding them.
        assert warehouse.current("gold", "fact_sales", refresh=True).version == version
    finally:
        spark.conf.unset("spark.ledgerline.warehouse")
