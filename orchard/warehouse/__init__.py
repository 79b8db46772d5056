"""Jobs over the e-commerce warehouse's raw source tables.

Each job takes a Spark session and the folder that holds the source tables
(``trade_orders``, ``pay_flow_0..2``, ``user_profiles``, ``shops``,
``review_lines``, ``file_listing``, one Parquet dataset each) and returns a
DataFrame. Jobs that write do so under a fresh folder of the export root
(see :func:`orchard.warehouse.tables.export_root`).
"""
