"""Explicit schemas. Nothing is inferred, so schema drift in a source cannot alter a table."""

PROVENANCE_COLUMNS = "source_file string, ingested_at timestamp_ntz"

# The business columns of the raw tables.
RAW_COLUMNS = {
    "ventes_clients": "row_id bigint, clicod string, clinom string, clivil string, clicp string",
    "ventes_commandes": (
        "row_id bigint, clicod string, cmdnum string, cmddat string, artcod string,"
        " qtecmd string, prixun string, mttht string, stcmd string"
    ),
    "ventes_remises": "row_no int, client string, remise string, commentaire string, valable_jusqu_au string",
    "finance_fournisseurs": (
        "fournisseur_id bigint, raison_sociale string, siren string, iban string, cdc_operation string, cdc_lsn string"
    ),
    "finance_ecritures": (
        "ecriture_id bigint, fournisseur_id bigint, numero_facture string, date_ecriture date, montant_ht string,"
        " taux_tva string, montant_ttc string, compte_comptable string, statut_paiement string"
    ),
    "finance_releve_bancaire": "date_operation string, libelle string, montant string, devise string",
    "finance_factures_recues": (
        "numero_facture string, date_facture string, fournisseur_nom string, fournisseur_siren string,"
        " montant_ht string, montant_tva string, montant_ttc string, canal string"
    ),
    "marketing_contacts": "contact_id bigint, email string, prenom string, nom string, date_creation date",
    "marketing_campagnes": "campagne_id bigint, nom string, type_campagne string, date_envoi date, utm_campaign string",
    "marketing_envois": "envoi_id bigint, contact_id bigint, campagne_id bigint, date_envoi date, statut string",
    "marketing_evenements_web": (
        "session_id bigint, contact_id bigint, type_evenement string, horodatage string, contexte_utm_source string,"
        " contexte_utm_medium string, contexte_utm_campaign string, contexte_page string"
    ),
    "marketing_stats_saas": (
        "account string, pull string, campagne_id bigint, nom string, envoyes bigint, ouverts bigint, clics bigint,"
        " desabonnements bigint, taux_ouverture decimal(9,4), taux_clic decimal(9,4)"
    ),
    "support_tickets": "ticket_id string, document_json string",
    "stock_articles": "artcod string, libelle string, emplacement string, seuil_reappro int, quantite_stock int",
    "stock_mouvements": (
        "mvtid bigint, artcod string, type_mvt string, quantite int, date_mvt timestamp_ntz, source_mvt string"
    ),
    "ventes_fiches": "fiche_id bigint, clicod string, siren string, emails array<string>",
    "marketing_declarations": (
        "declaration_id bigint, contact_id bigint, societe struct<nom string, code_postal string, siren string>"
    ),
}

# Raw tables loaded as full database extracts, mapped to the origin recorded in their source_file.
DATABASE_ORIGINS = {
    "finance_ecritures": "sqlserver:ecritures",
    "marketing_contacts": "mysql:contacts",
    "marketing_campagnes": "mysql:campagnes",
    "marketing_envois": "mysql:envois",
    "support_tickets": "mongodb:tickets",
    "stock_articles": "firebird:articles",
    "stock_mouvements": "firebird:mouvements",
}

# Adds the two tables used only for cross-domain entity resolution: billing records and declared employers.
ORIGINS = {
    **DATABASE_ORIGINS,
    "ventes_fiches": "facturation:fiches",
    "marketing_declarations": "mysql:declarations",
}

# Raw tables whose historical files are supplied as an already landed table.
LANDED_TABLES = ("ventes_clients", "ventes_commandes", "marketing_evenements_web")

SUPPLIER_CDC_TABLE = "finance_fournisseurs_cdc"
DROP_FOLDER = "fichiers_recus"

# Schemas of the source system extracts, one Parquet table each.
EXTRACT_SCHEMAS = {
    **{name: f"{RAW_COLUMNS[name]}, ingested_at timestamp_ntz" for name in ORIGINS},
    **{name: f"{RAW_COLUMNS[name]}, {PROVENANCE_COLUMNS}" for name in LANDED_TABLES},
    SUPPLIER_CDC_TABLE: (
        "cdc_lsn string, cdc_seq int, cdc_operation int, fournisseur_id bigint,"
        " raison_sociale string, siren string, iban string, ingested_at timestamp_ntz"
    ),
    DROP_FOLDER: f"{PROVENANCE_COLUMNS}, contenu binary",
}
