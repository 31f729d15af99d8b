-- Each accepted spelling, in lower case, with its standard term.
SELECT vocabulary, unnest(spellings) AS spelling, term
FROM (VALUES
    ('country', 'Peru', ['pe', 'peru']),
    ('country', 'Colombia', ['co', 'colombia']),
    ('country', 'Mexico', ['mx', 'mexico']),
    ('country', 'Chile', ['cl', 'chile']),
    ('country', 'Argentina', ['ar', 'argentina']),
    ('segment', 'Regular', ['regular']),
    ('segment', 'VIP', ['vip']),
    ('segment', 'Premium', ['premium']),
    ('category', 'Deportes', ['deporte']),
    ('category', 'Juguetes', ['juguete']),
    ('category', 'Electrónica', ['electronica']),
    ('product_status', 'Active', ['active']),
    ('product_status', 'Discontinued', ['discontinued', 'disc']),
    ('channel', 'Web', ['web']),
    ('channel', 'App', ['app']),
    ('channel', 'Tienda', ['tienda', 'tienda fisica']),
    ('order_status', 'Pending', ['pending']),
    ('order_status', 'Completed', ['completed']),
    ('order_status', 'Cancelled', ['cancelled']),
    ('order_status', 'Shipped', ['shipped']),
    ('payment_method', 'Credit Card', ['credit card']),
    ('payment_method', 'Debit Card', ['debit card']),
    ('payment_method', 'PayPal', ['paypal']),
    ('payment_method', 'Cash', ['cash', 'efectivo']),
    ('payment_status', 'Approved', ['approved']),
    ('payment_status', 'Pending', ['pending']),
    ('payment_status', 'Failed', ['failed']),
    ('payment_status', 'Refunded', ['refunded']),
    ('ticket_status', 'Open', ['open']),
    ('ticket_status', 'In Progress', ['in progress']),
    ('ticket_status', 'Closed', ['closed']),
    ('priority', 'Low', ['low']),
    ('priority', 'Medium', ['medium']),
    ('priority', 'High', ['high', 'urgente', 'alta']),
    ('event_type', 'product_view', ['product view']),
    ('event_type', 'add_to_cart', ['add to cart']),
    ('event_type', 'purchase', ['purchase'])
) AS terms(vocabulary, term, spellings)
