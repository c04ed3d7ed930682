"""Business constants that the jobs share.

Every value here is a default; the operators take them as arguments so a team can
change carriers, reason codes or slot lists without touching the logic.
"""

from __future__ import annotations

from datetime import date, datetime

# Run date and window length of the bundled sample tables (Nov 2026 activity).
SAMPLE_AS_OF = date(2026, 11, 25)
SAMPLE_RUN_TS = datetime(2026, 11, 25, 20, 0, 0)
SAMPLE_DAYS = 14
# First of the missed dates that the sample backfill catches up on.
SAMPLE_BACKFILL_FROM = date(2026, 11, 19)

# Carriers whose phones stay eligible; any other non-NULL network is excluded.
ALLOWED_CARRIERS = ("Otros Operadores", "Claro (Comcel - Comunicacion Celular S.A.)")

# Reason codes written to motivo_no_apto by the suppression rules.
REASON_SOLD = "VENTA"
REASON_BLACKLIST = "BLACKLIST"
REASON_CARRIER = "OPERADOR"
REASON_PREFIX = "TELEFONO"

# Suppression list names: four sold-phone lists, the blacklist and the postpaid list.
SOLD_LIST_PREFIX = "ventas_"
SOLD_LISTS = ("ventas_port", "ventas_mig", "ventas_hog", "ventas_other")
BLACKLIST = "blacklist"
POSTPAID_LIST = "pospago"

# Network written for every row of SMS provider 2, which reports none.
SMS_PROVIDER_WITHOUT_NETWORK = 2
SMS_DEFAULT_NETWORK = "Otros Operadores"

# Dialler platforms and the contact-base column prefix each one feeds.
CALL_PLATFORMS = {"INBOUND": "inb", "PREDICTIVO": "out", "BLASTER": "blaster"}

# WhatsApp statuses counted as a contact and as a failed delivery.
WHATSAPP_RECEIVED = "received"
WHATSAPP_FAILED = "delivery_failed"

# Divisor of both contact-pressure ratios, independent of the window length.
PRESSURE_DIVISOR = 30

# Valid phones: landline '60' + 8 digits or mobile '3' + 9 digits.
VALID_PHONE_PATTERN = r"^(60[0-9]{8}|3[0-9]{9})\z"
MOBILE_PREFIX = "3"
LANDLINE_PREFIX = "60"

# Lead workbook phone slots, in priority order (first slot wins a duplicate).
LEAD_PHONE_SLOTS = ("telenum", "celular1", "celular2", "celular3", "telefono1", "telefono2", "telefono3")

# Lead attributes carried to the output, in output order.
LEAD_ATTRIBUTES = (
    "idasignacion", "nombrecampana", "apellido", "ciudad", "cuenta", "direccion", "email",
    "estrategia", "estrato", "nombre", "numeroidentificacion", "paquete", "valoroferta1",
    "valoroferta2", "estado", "nombrecliente", "tipocliente", "antiguedad", "periodo", "segmento",
)

# The 28 workbook headers, lower-cased without accents, as a lead workbook holds them.
LEAD_HEADERS = (
    "idasignacion", "nombrecampana", "apellido", "celular1", "celular2", "celular3", "ciudad",
    "cuenta", "direccion", "email", "estrategia", "estrato", "nombre", "numeroidentificacion",
    "paquete", "telefono1", "telefono2", "telefono3", "telefonotelmex", "valoroferta1",
    "valoroferta2", "telenum", "estado", "nombrecliente", "tipocliente", "antiguedad", "periodo",
    "segmento",
)

# Original workbook headers and the names the lead table uses for them.
LEAD_HEADER_MAP = {
    "IdAsignacion": "idasignacion", "NombreCampaña": "nombrecampana", "Apellido": "apellido",
    "Celular1": "celular1", "Celular2": "celular2", "Celular3": "celular3", "Ciudad": "ciudad",
    "Cuenta": "cuenta", "Direccion": "direccion", "Email": "email", "Estrategia": "estrategia",
    "Estrato": "estrato", "Nombre": "nombre", "NumeroIdentificacion": "numeroidentificacion",
    "Paquete": "paquete", "Telefono1": "telefono1", "Telefono2": "telefono2",
    "Telefono3": "telefono3", "TelefonoTelmex": "telefonotelmex", "ValorOferta1": "valoroferta1",
    "ValorOferta2": "valoroferta2", "TeleNum": "telenum", "Estado": "estado",
    "NombreCliente": "nombrecliente", "TipoCliente": "tipocliente", "Antiguedad": "antiguedad",
    "Periodo": "periodo", "Segmento": "segmento",
}

# Sales report columns by position; home reports have a ninth column, cuenta.
SALES_COLUMNS = (
    "fecha_de_venta", "numero_de_venta", "tipo_de_venta", "cedula", "nombre_del_asesor",
    "operador", "estado_final", "segmento", "cuenta",
)
# Fourth header of a mobile report; home reports have 'CEDULA' there.
MOBILE_LAYOUT_MARKER = "CEDULA ASESOR"
CAMPAIGN_HOME = "HOGAR"
CAMPAIGN_MOBILE = "MOVIL"

# Day zero of spreadsheet date serials.
SPREADSHEET_EPOCH = "1899-12-30 00:00:00"

# Attachment extension kept by the sales mailbox (compared ignoring case).
REPORT_EXTENSION = ".xlsx"

# Date partition column of activity logs stored one folder per day (optional layout).
LOG_DAY_COLUMN = "log_day"
# Time column of each activity log.
LOG_TIME_COLUMNS = {"sms_log": "date_last_sms", "ivr_log": "date_last_ivr", "call_log": "date_last_call",
                    "whatsapp_log": "MES_CREATION_DATE"}
