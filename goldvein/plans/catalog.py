"""What the columns of the published gold tables hold, stored with the columns themselves.

A description becomes the column's comment in the Parquet files and in the catalog, so it
shows in ``DESCRIBE TABLE`` and in the schema of whatever reads the table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DESCRIPTIONS = {
    "dim_customers": {
        "customer_key": "Number of this row in the current load, from 1. It may change with the next load.",
        "customer_id": "The customer's number in the CRM system.",
        "customer_number": "Text code that CRM and ERP share for the customer.",
        "first_name": "Given name, without outer spaces.",
        "last_name": "Family name, without outer spaces.",
        "country": "Country from the ERP system; n/a if blank there, null if the ERP doesn't know the customer.",
        "marital_status": "Single, Married or n/a.",
        "gender": "Female, Male or n/a. The CRM decides; the ERP fills what it leaves open.",
        "birthdate": "Date of birth from the ERP; null if missing or impossible.",
        "create_date": "Day when the CRM recorded this version of the customer.",
    },
    "dim_products": {
        "product_key": "Number of this row in the current load, from 1. It may change with the next load.",
        "product_id": "Number of the product's current version in the CRM system.",
        "product_number": "Code of the product on order lines.",
        "product_name": "Name under which the product is sold.",
        "category_id": "Code of the product's category and subcategory.",
        "category": "Main group of products, such as all bikes; null if the code is unknown.",
        "subcategory": "Narrower group within the category.",
        "maintenance": "Yes if products of this kind need servicing, else No.",
        "product_cost": "What one unit costs us, in whole currency units; 0 if not recorded.",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a.",
        "start_date": "First day on which this version of the product is valid.",
    },
    "fact_sales": {
        "order_number": "Code of the order that this line belongs to.",
        "product_key": "The product sold; null if its code matches no current product.",
        "customer_key": "The buyer; null if the id matches no customer.",
        "order_date": "Day of the order; null if the source held no real date.",
        "shipping_date": "Day when the goods left; null if the source held no real date.",
        "due_date": "Day by which the order was to be paid; null if the source held no real date.",
        "sales_amount": "What the line brought in, in whole currency units, after repair of wrong amounts.",
        "quantity": "Units sold on this line.",
        "price": "Price of one unit, derived from the amount where the source held none.",
    },
    "report_customers": {
        "customer_key": "The buyer; null on the one row for all unknown buyers.",
        "customer_number": "Text code that CRM and ERP share for the customer.",
        "customer_name": "Given and family name with a space between.",
        "age": "Years of age that the buyer reaches in the year of the report.",
        "age_group": "Range that the age falls into, in steps of ten years; unknown ages count as the highest.",
        "customer_status": "VIP, Regular or New, by length of history and total spending.",
        "total_orders": "How many different orders the buyer placed.",
        "total_sales": "What all the buyer's order lines brought in.",
        "total_quantity": "Units bought over all orders.",
        "total_products": "How many different known products were bought.",
        "last_order_date": "Day of the buyer's latest order.",
        "recency": "Months from the latest order to the date of the report.",
        "lifespan": "Months from the first order to the latest.",
        "avg_order_value": "Sales for each order, rounded down.",
        "avg_monthly_spend": "Sales for each month of the lifespan, rounded down.",
    },
    "report_products": {
        "product_key": "The product sold; null on the one row for all unknown products.",
        "product_name": "Name under which the product is sold.",
        "category": "Main group that the product belongs to.",
        "subcategory": "Narrower group within the category.",
        "product_cost": "What one unit costs us, in whole currency units.",
        "last_sale_date": "Day when the product was last ordered.",
        "recency_in_months": "Months from the last sale to the date of the report.",
        "product_segment": "High-Performer, Mid-Range or Low-Performer, by total sales.",
        "lifespan": "Months from the first sale to the last.",
        "total_orders": "How many different orders held the product.",
        "total_sales": "What all lines with the product brought in.",
        "total_quantity": "Units sold over all orders.",
        "total_customers": "How many different known customers bought it.",
        "avg_selling_price": "Mean over lines of amount by unit, to one decimal.",
        "avg_order_revenue": "Sales for each order with the product, rounded down.",
        "avg_monthly_revenue": "Sales for each month of the lifespan, rounded down.",
    },
}

REFERENCES = {("fact_sales", "product_key"): "dim_products.product_key", ("fact_sales", "customer_key"): "dim_customers.customer_key"}


def described(df: DataFrame, table: str) -> DataFrame:
    """The rows of a gold table with each column's description, and what it refers to, attached to it."""
    texts = DESCRIPTIONS[table]
    about = lambda c: {"comment": texts[c]} | ({"refers_to": REFERENCES[table, c]} if (table, c) in REFERENCES else {})
    return df.select(*[F.col(c).alias(c, metadata=about(c)) for c in df.columns])


def data_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column of the tables, as a reader of them finds it."""
    rows = [(name, f.name, i + 1, f.dataType.simpleString(), f.metadata.get("refers_to"), f.metadata.get("comment"))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string, refers_to string, description string")
