"""The sales refresh from report workbooks."""

from datetime import date, datetime

import pytest

from contactflow.plans import sales
from contactflow.sources import xlsx

RUN_TS = datetime(2026, 11, 25, 20)
HOME = ["FECHA DE VENTA", "NUMERO DE VENTA", "TIPO DE VENTA", "CEDULA", "NOMBRE DEL ASESOR", "OPERADOR", "ESTADO FINAL ",
        "SEGMENTO", "CUENTA"]
MOBILE = [*HOME[:3], "CEDULA ASESOR", *HOME[4:8], "OBSERVACION"]


@pytest.fixture
def mailbox(spark, tmp_path):
    """A made-up mailbox with one report for each campaign, and the reports' workbooks."""
    tables = {
        "mail_messages": spark.createDataFrame(
            [(1, datetime(2026, 11, 25, 9), "Home@x.co", [("a.xlsx", 1)]), (2, datetime(2026, 11, 25, 10), "mobile@x.co", [("b.xlsx", 1)])],
            "message_id long, received_ts timestamp_ntz, sender string, attachments array<struct<file_name string, size_bytes long>>"),
        "mail_routes": spark.createDataFrame([("HOGAR", "home@x.co"), ("MOVIL", "mobile@x.co;")], "campaign string, senders string"),
        "sales_loaded": spark.createDataFrame([], "campaign string, fecha_de_venta timestamp_ntz, numero_de_venta string, "
                                              "tipo_de_venta string, cedula string, nombre_del_asesor string, operador string, "
                                              "estado_final string, segmento string, cuenta string, upload_at timestamp_ntz"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/tables/{name}.parquet")
    rest = ["T", "007", "Ana ", None, "", "S"]
    xlsx.write_workbook(f"{tmp_path}/reports/1_1.xlsx", HOME, iter([[date(2026, 11, 3), "H1", *rest, "acc"]]))
    xlsx.write_workbook(f"{tmp_path}/reports/2_1.xlsx", MOBILE,
                        iter([[xlsx.DaySerial("46351.4375"), "M1", *rest, "note"], ["2026-11-04T08:00:00", "M2", *rest]]))
    return tmp_path


def test_refresh_reads_saved_workbooks(spark, mailbox):
    sales.run_sales_refresh(spark, f"{mailbox}/tables", f"{mailbox}/sales", f"{mailbox}/kept", "2026-11-25", RUN_TS,
                            f"{mailbox}/reports")
    rest = ("T", "007", "Ana ", None, "", "S")
    got = {tuple(r) for r in spark.read.parquet(f"{mailbox}/sales").collect()}
    assert got == {("HOGAR", datetime(2026, 11, 3), "H1", *rest, "acc", RUN_TS),
                   ("MOVIL", datetime(2026, 11, 25, 10, 30), "M1", *rest, None, RUN_TS),
                   ("MOVIL", datetime(2026, 11, 4, 8), "M2", *rest, None, RUN_TS)}


def test_another_file_name_is_refused(spark, tmp_path):
    xlsx.write_workbook(f"{tmp_path}/notes.xlsx", HOME, iter([[None] * 8 + ["x"]]))
    with pytest.raises(Exception, match="not a saved report"):
        sales.sales_workbook_scan(spark, str(tmp_path)).collect()
