-- uses: timely_changes
SELECT
    invoice_id, issue.change_id AS issue_change_id, payment.change_id AS payment_change_id,
    (epoch_us(payment.changed_at) - epoch_us(issue.changed_at)) // 1000000 AS delay_seconds
FROM timely_changes issue JOIN timely_changes payment USING (invoice_id)
WHERE issue.op = 'insert' AND payment.op = 'update' AND payment.status = 'paid'
    AND payment.changed_at BETWEEN issue.changed_at AND issue.changed_at + INTERVAL 720 HOUR
