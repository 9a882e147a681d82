"""The company schema: departments, their employees, and one salary per employee."""

from pyspark.sql.types import DecimalType, LongType, StringType

from tablewarden.schema import Field, ForeignKey, OnDelete, Schema, Table

MONEY = DecimalType(10, 2)

DEPARTMENTS = Table(
    name="departments",
    fields=(
        Field("department_id", LongType(), required=True),
        Field("department_name", StringType(), required=True, max_length=255),
    ),
    primary_key=("department_id",),
    unique=(("department_name",),),
    serial="department_id",
)

EMPLOYEES = Table(
    name="employees",
    fields=(
        Field("employee_id", LongType(), required=True),
        Field("first_name", StringType(), required=True, max_length=100),
        Field("last_name", StringType(), required=True, max_length=100),
        Field("department_id", LongType()),
    ),
    primary_key=("employee_id",),
    foreign_keys=(
        ForeignKey("department_id", "departments", "department_id", OnDelete.SET_NULL),
    ),
    serial="employee_id",
)

SALARIES = Table(
    name="salaries",
    fields=(
        Field("employee_id", LongType(), required=True),
        Field("salary", MONEY, required=True),
    ),
    primary_key=("employee_id",),
    foreign_keys=(
        ForeignKey("employee_id", "employees", "employee_id", OnDelete.CASCADE),
    ),
)

COMPANY = Schema((DEPARTMENTS, EMPLOYEES, SALARIES))
