"""Fixed schemas of the stored collections.

Stored collections are always read with these schemas, never inferred: an
empty folder then still has columns, a missing column (older documents lack
some fields) reads as NULL, and decimals and dates keep their types.
"""

from pyspark.sql import types as T

#: The employee record: one current profile per person, keyed by partyId.
PROFILE_FIELDS = [
    ("partyId", T.StringType()),
    ("workdayId", T.LongType()),
    ("guid", T.StringType()),
    ("firstName", T.StringType()),
    ("lastName", T.StringType()),
    ("preferredFirstName", T.StringType()),
    ("preferredLastName", T.StringType()),
    ("email", T.StringType()),
    ("managementLevel", T.StringType()),
    ("costCenter", T.StringType()),
    ("constCenterLevel4", T.StringType()),
    ("segment", T.StringType()),
    ("employeeStatus", T.StringType()),
    ("employeeStatusCode", T.StringType()),
    ("businessTitle", T.StringType()),
    ("employeeType", T.StringType()),
    ("globalLOS", T.StringType()),
    ("hireDate", T.DateType()),
    ("jobProfile", T.StringType()),
    ("jobLevel", T.StringType()),
    ("jobFamily", T.StringType()),
    ("location", T.StringType()),
    ("positionTimeTypeId", T.StringType()),
    ("coachId", T.LongType()),
    ("hrManagerId", T.LongType()),
    ("jobFamilyGroup", T.StringType()),
    ("isRelationshipLeader", T.BooleanType()),
    ("isTalentConsultant", T.BooleanType()),
]
PROFILE_COLUMNS = [name for name, _ in PROFILE_FIELDS]

#: Audit columns added by the sync; times are text with six fraction digits.
AUDIT_FIELDS = [
    ("createdDate", T.StringType()),
    ("updatedDate", T.StringType()),
    ("isDeleted", T.BooleanType()),
]

EMPLOYEE_RECORD = T.StructType(
    [T.StructField(n, t, True) for n, t in PROFILE_FIELDS + AUDIT_FIELDS]
)
EMPLOYEE_COLUMNS = EMPLOYEE_RECORD.fieldNames()

#: The stored collection also carries the store's own document id.
EMPLOYEE_DOCUMENT = T.StructType(
    [EMPLOYEE_RECORD["partyId"], T.StructField("_id", T.StringType(), True)]
    + [f for f in EMPLOYEE_RECORD.fields if f.name != "partyId"]
)

CUSTOMER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("satisfaction", T.IntegerType()),
])

ITEM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("quantity", T.IntegerType()),
])

#: A sale as the document store holds it.
SALE_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("saleDate", T.TimestampNTZType()),
    T.StructField("storeLocation", T.StringType()),
    T.StructField("customer", CUSTOMER),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("couponUsed", T.BooleanType()),
    T.StructField("purchaseMethod", T.StringType()),
    T.StructField("note", T.StringType()),
])

#: Worker records as a delimited extract carries them.
WORKER_PERSONAL = T.StructType([
    T.StructField("Worker_ID", T.LongType()),
    T.StructField("Party_ID", T.StringType()),
    T.StructField("Guid", T.StringType()),
    T.StructField("Legal_First_Name", T.StringType()),
    T.StructField("Preferred_First_Name", T.StringType()),
    T.StructField("Legal_Last_Name", T.StringType()),
    T.StructField("Preferred_Last_Name", T.StringType()),
    T.StructField("Email_Address_WorkEmail", T.StringType()),
    T.StructField("PPID", T.StringType()),
])
